-- Each row of `panel` with lists of its run's values so far.
SELECT
    *,
    list(weeks_out) OVER so_far AS weeks_history,
    list(range_out_weekly) OVER so_far AS range_out_history,
    list(actual_completed_sales_weekly) OVER so_far AS actual_history,
    list(forecasted_remaining_sales_weekly) OVER so_far AS forecast_history,
    (count(DISTINCT catalogue_group) OVER (PARTITION BY product_group) - 1)::INTEGER
        AS catalogue_count
FROM panel
WINDOW so_far AS (PARTITION BY product_group, catalogue_group ORDER BY weeks_out DESC)
