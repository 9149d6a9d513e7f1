-- The feature rows of the clean panel that hold no null.
WITH panel AS $clean_panel
SELECT * FROM $unvalidated_features
WHERE COLUMNS(*) IS NOT NULL
