-- The lines of the product files.
WITH files AS (FROM product_files),
layout AS (
    SELECT
        ['ProductKey', 'Supplier', 'HierarchyLevel1', 'HierarchyLevel2', 'DIorDOM', 'Seasonal']
            AS names,
        ['integer', 'integer', 'integer', 'integer', 'text', 'flag'] AS kinds
)
SELECT * FROM $csv_verdicts
