WITH loans AS (
    SELECT min(mob) AS enters, min(mob) FILTER (bad = 1) AS fails,
           coalesce(fails, max(mob)) AS exits
    FROM flagged WHERE loan_id IS NOT NULL AND mob >= 1 GROUP BY loan_id
), ages AS (
    SELECT mob, count(*) AS at_risk, count(*) FILTER (fails = mob) AS default_count,
           default_count / at_risk AS hazard
    FROM (SELECT DISTINCT exits AS mob FROM loans) JOIN loans ON mob BETWEEN enters AND exits
    GROUP BY mob
)
SELECT *, product(1 - hazard) OVER (ORDER BY mob) AS survival FROM ages
