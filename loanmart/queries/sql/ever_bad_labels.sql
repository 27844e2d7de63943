SELECT loan_id, max(bad) FILTER (mob = 6) AS label, max(bad) AS ever_label,
       min(mob) FILTER (bad = 1) AS first_bad_mob, count(DISTINCT mob)::INT AS months_seen
FROM flagged WHERE loan_id IS NOT NULL AND mob BETWEEN 1 AND 6
GROUP BY loan_id HAVING max(mob) = 6
