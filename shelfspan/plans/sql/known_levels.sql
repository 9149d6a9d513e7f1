-- Each level in `features`, and whether it is kept.
SELECT *, coalesce(list_contains(values_to_keep, level), false) AS kept
FROM $level_values JOIN $fit_categories USING (column_name)
