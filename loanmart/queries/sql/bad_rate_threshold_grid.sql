SELECT threshold, mob, count(*) AS row_count, count(*) FILTER (dpd >= threshold) AS bad_rows,
       bad_rows / row_count AS bad_rate
FROM (SELECT mob, dpd, unnest((SELECT list_distinct(list(dpd)) FROM label_definitions)) AS threshold
      FROM cohort)
GROUP BY threshold, mob
