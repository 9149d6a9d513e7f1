-- The history, with the decided weeks in place of any that they restate.
WITH versions AS (
    SELECT *, false AS is_change FROM $clean_panel
    UNION ALL
    SELECT * EXCLUDE (decided_at), true FROM $attach_decisions
    WHERE discontinued_target IS NOT NULL
)
SELECT
    * EXCLUDE (is_change),
    CASE
        WHEN NOT is_change THEN 'kept'
        WHEN count(*) OVER same_key = 2 THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM versions
WINDOW same_key AS (PARTITION BY product_group, catalogue_group, weeks_out)
QUALIFY is_change = max(is_change) OVER same_key
