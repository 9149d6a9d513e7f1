-- Each run against the earlier runs of its product.
WITH runs AS $last_weeks
SELECT
    run.product_group,
    run.catalogue_group,
    count(earlier.catalogue_group)::INTEGER AS prior_catalogue_count,
    (count(*) FILTER (earlier.discontinued_target))::INTEGER AS n_prior_discontinued,
    max(earlier.catalogue_group::BIGINT)::VARCHAR AS previous_catalogue_group,
    last(earlier.discontinued_target ORDER BY earlier.catalogue_group::BIGINT)
        AS previous_discontinued,
    last(earlier.actual_completed_sales_weekly ORDER BY earlier.catalogue_group::BIGINT)
        AS previous_final_actuals
FROM runs AS run
LEFT JOIN runs AS earlier
    ON earlier.product_group = run.product_group
    AND earlier.catalogue_group::BIGINT < run.catalogue_group::BIGINT
GROUP BY ALL
