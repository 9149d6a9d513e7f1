-- Range-out runs, ranked by revenue within their catalogue.
SELECT
    product_group, catalogue_group, weeks_out,
    price * forecasted_remaining_sales_weekly AS revenue,
    row_number() OVER ranking AS revenue_rank,
    sum(revenue) OVER ranking / sum(revenue) OVER (PARTITION BY catalogue_group)
        AS cumulative_share
FROM $last_weeks
WHERE range_out_weekly AND revenue > 0
WINDOW ranking AS (PARTITION BY catalogue_group ORDER BY revenue DESC, product_group)
