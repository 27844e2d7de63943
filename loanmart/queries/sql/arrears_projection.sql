WITH RECURSIVE steps AS MATERIALIZED (
    FROM transitions
), book(months_ahead, stage, loans) AS (
    SELECT 0, stage, count(*)::DOUBLE FROM panel WHERE snapshot_date = DATE '2024-12-01' GROUP BY 2
    UNION ALL
    SELECT months_ahead + 1, next_stage, sum(loans * chance)
    FROM book JOIN steps ON from_stage = stage
    WHERE months_ahead < 12 GROUP BY 1, 2
)
SELECT months_ahead::INT AS months_ahead, stage::INT AS stage, coalesce(loans, 0) AS expected_loans
FROM (SELECT months_ahead, unnest(range(-1, 4)) AS stage FROM range(1, 13) AS t(months_ahead))
LEFT JOIN book USING (months_ahead, stage)
