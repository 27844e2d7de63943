SELECT layer, snapshot_date, count(*) AS row_count, count(DISTINCT loan_id) AS loans,
       ceil(count(*) / 400000)::BIGINT AS file_count
FROM (SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer FROM daily_silver)
WHERE layer <> 'gold' OR (mob = 6 AND day(snapshot_date) = 1)
GROUP BY layer, snapshot_date
