-- All three splits, encoded.
WITH features AS $split_features
SELECT * FROM $encoded_features
