-- Coverage and accuracy of the rule.
SELECT
    weeks_out,
    count(*) AS n_rows,
    count(easy_pred_discontinue) AS n_decided,
    count(*) FILTER (easy_pred_discontinue = discontinued_target) AS n_correct,
    n_decided / n_rows AS coverage,
    n_correct / nullif(n_decided, 0) AS decided_accuracy,
    avg(accuracy::INTEGER) AS lenient_accuracy
FROM $rule_prediction JOIN $clean_panel USING (product_group, catalogue_group, weeks_out)
WHERE discontinued_target IS NOT NULL
GROUP BY weeks_out
