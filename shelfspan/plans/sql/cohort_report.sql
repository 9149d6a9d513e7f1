-- Boxes and rates for single-catalogue training products at week 1.
WITH cohort AS (
    FROM $split_features WHERE split = 'train' AND catalogue_count = 0 AND weeks_out = 1
)
SELECT * FROM $cohort_figures
