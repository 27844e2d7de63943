WITH islands AS (
    SELECT *, year(snapshot_date) * 12 + month(snapshot_date)
                  - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS island
    FROM panel WHERE overdue_amt > 0
), spells AS (
    SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY island)::INT AS spell_no,
           min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
           count(*)::INT AS month_count, max(dpd) AS peak_dpd
    FROM islands GROUP BY loan_id, island
)
SELECT s.*, CASE WHEN p.loan_id IS NOT NULL THEN 'cured'
                 WHEN end_date = DATE '2024-12-01' THEN 'ongoing' ELSE 'unreported' END AS outcome
FROM spells s
LEFT JOIN panel p ON p.loan_id = s.loan_id AND p.snapshot_date = end_date + INTERVAL 1 MONTH
