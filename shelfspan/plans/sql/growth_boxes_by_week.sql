-- Boxes of growth by week and label.
WITH measured (section, group_value, value) AS (
    SELECT weeks_out, discontinued_target, log_estimated_growth_sales_weekly
    FROM $history_features
    WHERE discontinued_target IS NOT NULL AND log_estimated_growth_sales_weekly IS NOT NULL
)
SELECT * RENAME (section AS weeks_out, group_value AS discontinued_target)
FROM $box_figures
