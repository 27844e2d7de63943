SELECT snapshot_date, count(mob) AS label_count, count(*) FILTER (bad = 1) AS bad_count,
       count(*) FILTER (dpd BETWEEN 1 AND 29) AS short_month_count,
       count(mob) - count(dpd) AS null_dpd_count, avg(bad) AS bad_rate,
       sum(sum(bad)) OVER recent / nullif(sum(count(mob)) OVER recent, 0) AS bad_rate_3m
FROM months LEFT JOIN (FROM flagged WHERE mob = 6) USING (snapshot_date)
GROUP BY snapshot_date
WINDOW recent AS (ORDER BY snapshot_date ROWS 2 PRECEDING)
