-- The run's values so far.
SELECT
    product_group, catalogue_group, weeks_out,
    weeks_history, range_out_history, actual_history, forecast_history
FROM $history_features
