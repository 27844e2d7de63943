WITH segments AS (
    SELECT tenure::VARCHAR AS term, coalesce(year(loan_start_date)::VARCHAR, 'unknown') AS began,
           CASE WHEN loan_amt < 2000 THEN 'small'
                WHEN loan_amt < 10000 THEN 'medium' ELSE 'large' END AS band, bad
    FROM flagged WHERE mob = 6
)
SELECT coalesce(term, 'all') AS tenure_group, coalesce(band, 'all') AS amount_band,
       coalesce(began, 'all') AS start_year, count(*) AS row_count,
       sum(bad)::BIGINT AS bad_rows, avg(bad) AS bad_rate
FROM segments GROUP BY CUBE (term, band, began) HAVING count(*) > 0
