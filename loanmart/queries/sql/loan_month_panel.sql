SELECT panel.* EXCLUDE (bad, stage), copies, versions
FROM panel
JOIN (SELECT loan_id, snapshot_date, count(*) AS copies, count(DISTINCT silver) AS versions
      FROM silver GROUP BY ALL) USING (loan_id, snapshot_date)
