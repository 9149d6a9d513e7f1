-- Each numeric value in `features`, with its z-score before and after clipping.
SELECT
    *,
    greatest(coalesce(std_stat, 0), 1e-6) AS spread,
    (value - mean_stat) / spread AS z,
    least(greatest(z, -6), 6) AS clipped
FROM $numeric_values JOIN $fit_scaling USING (feature)
