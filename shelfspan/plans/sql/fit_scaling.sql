-- Statistics of the train split.
WITH features AS (FROM $split_features WHERE split = 'train')
SELECT
    feature,
    min(value) AS min_stat,
    max(value) AS max_stat,
    avg(value) AS mean_stat,
    stddev_samp(value) AS std_stat
FROM $numeric_values
GROUP BY ALL
