-- The coefficient of variation of demand so far.
SELECT
    product_group, catalogue_group, weeks_out,
    cv_forecasted_remaining_sales, cv_actual_completed_sales
FROM $history_features
