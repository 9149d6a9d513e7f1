-- The age of the run and its gaps so far.
SELECT
    product_group, catalogue_group, weeks_out,
    weeks_in, start_runtime, n_missing_runtimes, first_week
FROM $history_features
