-- A thousand months stand in for a lifetime.
WITH RECURSIVE steps AS MATERIALIZED (
    FROM transitions WHERE from_stage BETWEEN 0 AND 2
), first_default(elapsed, stage, probability) AS (
    SELECT 0, 3, 1::DOUBLE
    UNION ALL
    SELECT elapsed + 1, from_stage, sum(chance * probability)
    FROM first_default JOIN steps ON next_stage = stage
    WHERE elapsed < 1000 GROUP BY 1, 2
)
SELECT stage, moves, coalesce(sum(probability) FILTER (elapsed <= 12), 0) AS within_12_months,
       coalesce(sum(probability), 0) AS lifetime
FROM (SELECT from_stage AS stage, sum(observed)::BIGINT AS moves FROM steps GROUP BY 1)
LEFT JOIN first_default USING (stage)
GROUP BY stage, moves
