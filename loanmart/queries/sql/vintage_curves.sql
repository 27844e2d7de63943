SELECT date_trunc('month', loan_start_date)::DATE AS vintage, mob, count(*) AS row_count,
       sum(bad)::BIGINT AS bad_rows, avg(bad) AS bad_rate,
       if(sum(balance) > 0, sum(bad * balance) / sum(balance), NULL) AS bad_balance_share
FROM flagged WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob
