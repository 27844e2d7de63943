WITH scores AS (
    SELECT loan_id, mob, max(coalesce(dpd, 0)) AS score
    FROM cohort WHERE mob BETWEEN 1 AND 9 GROUP BY ALL
), ranked AS (
    SELECT mob, bad,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
           sum(bad) OVER by_score / nullif(sum(bad) OVER at_mob, 0)
               - sum(1 - bad) OVER by_score / nullif(sum(1 - bad) OVER at_mob, 0) AS gap
    FROM scores
    JOIN (SELECT loan_id, max(bad) AS bad FROM cohort WHERE mob = 10 GROUP BY ALL) USING (loan_id)
    WINDOW at_mob AS (PARTITION BY mob), by_score AS (PARTITION BY mob ORDER BY score)
)
SELECT mob, count(*) AS loans, sum(bad)::BIGINT AS bad_loans,
       (sum(bad * mid_rank) - bad_loans * (bad_loans + 1) / 2)
           / nullif(bad_loans * (loans - bad_loans), 0) AS auc,
       max(abs(gap)) AS ks
FROM ranked GROUP BY mob
