WITH exposures AS (
    SELECT snapshot_date, sum(balance) AS exposure
    FROM panel WHERE Customer_ID IS NOT NULL AND balance > 0 GROUP BY snapshot_date, Customer_ID
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY exposure) AS i,
           count(*) OVER (PARTITION BY snapshot_date) AS n,
           exposure / sum(exposure) OVER (PARTITION BY snapshot_date) AS part
    FROM exposures
)
SELECT snapshot_date, count(*) AS customers, sum(exposure) AS total_balance,
       sum(part) FILTER (i > n - 10) AS top_ten_share, sum(part * part) AS hhi,
       sum((2 * i - n - 1) * part / n) AS gini
FROM ranked GROUP BY snapshot_date
