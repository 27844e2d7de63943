SELECT mob, avg(bad) AS bad_rate FROM cohort GROUP BY mob
