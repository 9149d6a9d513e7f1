-- Outcomes by the shape of the run.
SELECT
    n_missing_runtimes > 0 AS has_gap,
    weeks_in <= 20 AS short_run,
    weeks_out > 1 AS ends_early,
    n_product_out_flips = 0 AS steady_status,
    catalogue_count = 0 AS single_catalogue,
    count(*) AS n_runs,
    count(*) FILTER (discontinued_target) AS n_discontinued,
    avg(discontinued_target::INTEGER) AS discontinued_rate
FROM $last_weeks
WHERE discontinued_target IS NOT NULL
GROUP BY ALL
