SELECT outcome, count(raw) AS row_count, count(DISTINCT raw.loan_id) AS loans,
       count(*) FILTER (typed.installment_num = 6) AS rows_at_mob_6
FROM unnest(['no_day', 'outside_range', 'not_month_start', 'landed']) AS o(outcome)
LEFT JOIN ledger ON outcome = CASE
    WHEN day IS NULL THEN 'no_day'
    WHEN day NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' THEN 'outside_range'
    WHEN day(day) <> 1 THEN 'not_month_start'
    ELSE 'landed' END
GROUP BY outcome
