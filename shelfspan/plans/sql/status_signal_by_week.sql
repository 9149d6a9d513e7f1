-- Label rates by week, origin and status.
SELECT
    weeks_out, domestic, range_out_weekly,
    count(*) AS n_rows,
    avg(discontinued_target::INTEGER) AS discontinued_rate,
    stddev_samp(discontinued_target::INTEGER) AS std_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY weeks_out, domestic) AS status_share
FROM $clean_panel
WHERE discontinued_target IS NOT NULL
GROUP BY weeks_out, domestic, range_out_weekly
