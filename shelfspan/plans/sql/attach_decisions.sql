-- The new weeks with their decisions.
SELECT * FROM $feed_panel LEFT JOIN $final_decisions USING (product_group, catalogue_group)
