WITH rules AS (
    SELECT DISTINCT dpd, mob, dpd || 'dpd_' || mob || 'mob' AS label_def
    FROM label_definitions WHERE label_def IS NOT NULL
), verdicts AS (
    SELECT label_def, loan_id, bool_or(coalesce(c.dpd >= r.dpd, false)) AS is_flagged
    FROM cohort c JOIN rules r USING (mob) GROUP BY ALL
), outcomes AS (
    SELECT loan_id, max(bad) = 1 AS is_bad FROM cohort WHERE installment_num = 10 GROUP BY ALL
)
SELECT label_def,
       count(*) FILTER (is_flagged AND is_bad) AS true_bad,
       count(*) FILTER (is_flagged AND NOT is_bad) AS false_bad,
       count(*) FILTER (NOT is_flagged AND is_bad) AS missed_bad,
       count(*) FILTER (NOT is_flagged AND NOT is_bad) AS true_good,
       true_bad / nullif(true_bad + false_bad, 0) AS label_precision,
       true_bad / nullif(true_bad + missed_bad, 0) AS label_recall
FROM rules LEFT JOIN (FROM verdicts JOIN outcomes USING (loan_id)) USING (label_def)
GROUP BY label_def
