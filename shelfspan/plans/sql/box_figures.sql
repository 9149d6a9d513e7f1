-- Box-plot figures of `value` for each `section` and `group_value` in `measured`.
WITH quartiles AS (
    SELECT
        section,
        group_value,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS q2,
        quantile_cont(value, 0.75) AS q3
    FROM measured
    GROUP BY ALL
)
SELECT
    section,
    group_value,
    count(*) AS n_rows,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    q1, q2, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM measured JOIN quartiles USING (section, group_value)
GROUP BY section, group_value, q1, q2, q3
