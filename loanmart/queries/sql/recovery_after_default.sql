WITH defaults AS (
    SELECT loan_id, min(snapshot_date) AS default_date, arg_min(balance, snapshot_date) AS owed
    FROM panel WHERE bad = 1 GROUP BY loan_id
), horizons AS (
    SELECT default_date, count(*) AS loans, sum(owed) AS exposure,
           unnest(generate_series(1, date_diff('month', default_date, DATE '2024-12-01')))::INT
               AS months_after
    FROM defaults GROUP BY default_date
), payments AS (
    SELECT default_date, date_diff('month', default_date, snapshot_date) AS elapsed, paid_amt
    FROM panel JOIN defaults USING (loan_id)
)
SELECT h.default_date, months_after, loans, exposure, coalesce(sum(paid_amt), 0) AS recovered,
       if(exposure > 0, recovered / exposure, NULL) AS recovery_rate
FROM horizons h
LEFT JOIN payments p ON p.default_date = h.default_date AND elapsed BETWEEN 1 AND months_after
GROUP BY h.default_date, months_after, loans, exposure
