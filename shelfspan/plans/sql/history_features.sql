-- Every feature of each row of the clean panel.
WITH panel AS $clean_panel
SELECT * FROM $weekly_features
