SELECT snapshot_date, count(day) AS row_count,
       count(*) FILTER (typed.installment_num = 6) AS label_count
FROM (SELECT DISTINCT snapshot_date FROM requested_months)
LEFT JOIN ledger ON day = snapshot_date
GROUP BY snapshot_date
