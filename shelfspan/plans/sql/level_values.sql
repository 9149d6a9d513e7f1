-- One row for the supplier and each category of every row in `features`.
SELECT * FROM (SELECT *, weeks_out AS week_key FROM features)
UNPIVOT INCLUDE NULLS (level FOR column_name IN (supplier, specific_category, broad_category))
