-- Each week's status against the decision on its run.
SELECT
    catedition,
    weeks_out,
    count(*) AS n_runs,
    count(*) FILTER (range_out_weekly) AS n_range_out,
    count(*) FILTER (discontinued_target) AS n_discontinued,
    count(*) FILTER (range_out_weekly = discontinued_target) AS n_agree
FROM $latest_weeks JOIN $final_decisions USING (product_group, catalogue_group)
GROUP BY ALL
