-- The new weeks, encoded.
WITH features AS $new_features
SELECT * EXCLUDE (split, discontinued_target_bool) FROM $encoded_features
