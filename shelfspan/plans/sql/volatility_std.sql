-- The standard deviation of demand so far.
SELECT
    product_group, catalogue_group, weeks_out,
    std_forecasted_remaining_sales, std_actual_completed_sales
FROM $history_features
