SELECT snapshot_date, from_stage, to_stage, count(*) AS loans, sum(balance) AS total_balance,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_stage) AS roll_rate
FROM moves GROUP BY snapshot_date, from_stage, to_stage
