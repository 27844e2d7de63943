WITH steps AS (
    FROM (SELECT loan_id, snapshot_date, balance::DOUBLE AS closing FROM panel)
    FULL JOIN (SELECT loan_id, (snapshot_date + INTERVAL 1 MONTH)::DATE AS snapshot_date,
                      balance::DOUBLE AS opening
               FROM panel) USING (loan_id, snapshot_date)
)
SELECT snapshot_date,
       count(closing) FILTER (opening IS NULL) AS entered_loans,
       count(opening) FILTER (closing IS NULL) AS left_loans,
       count(closing - opening) AS continuing_loans,
       coalesce(sum(opening), 0) AS opening_balance,
       coalesce(sum(closing) FILTER (opening IS NULL), 0) AS entered_balance,
       coalesce(sum(opening) FILTER (closing IS NULL), 0) AS left_balance,
       coalesce(sum(closing - opening), 0) AS continuing_change,
       coalesce(sum(closing), 0) AS closing_balance
FROM months LEFT JOIN steps USING (snapshot_date)
WHERE snapshot_date > DATE '2023-01-01'
GROUP BY snapshot_date
