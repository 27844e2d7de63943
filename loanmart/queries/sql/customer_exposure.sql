SELECT Customer_ID, snapshot_date, count(*) AS loans, sum(bad)::BIGINT AS bad_loans,
       sum(balance) AS total_balance, sum(overdue_amt) AS total_overdue, max(dpd) AS worst_dpd,
       max(bad) * sum((1 - bad) * balance) AS cross_default_balance
FROM panel WHERE Customer_ID IS NOT NULL
GROUP BY Customer_ID, snapshot_date
