-- The last decision on each run.
SELECT
    productkey::VARCHAR AS product_group,
    catedition::VARCHAR AS catalogue_group,
    discontinuedtf AS discontinued_target,
    decided_at
FROM range_decisions
WHERE productkey IS NOT NULL AND catedition IS NOT NULL AND discontinuedtf IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY productkey, catedition ORDER BY decided_at DESC, decision_id DESC
) = 1
