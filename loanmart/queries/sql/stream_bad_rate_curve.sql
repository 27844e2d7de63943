SELECT mob, count(*) AS row_count, sum(bad)::BIGINT AS bad_rows, avg(bad) AS bad_rate
FROM cohort GROUP BY mob
