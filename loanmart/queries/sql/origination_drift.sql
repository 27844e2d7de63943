WITH loans AS (
    FROM panel
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id)
        AND loan_start_date IS NOT NULL AND loan_amt > 0
), baseline AS (
    SELECT list(loan_amt ORDER BY loan_amt) AS sizes, count(*) AS n
    FROM loans WHERE loan_start_date < DATE '2024-01-01'
), binned AS (
    SELECT if(loan_start_date < DATE '2024-01-01', NULL, date_trunc('month', loan_start_date)::DATE)
               AS vintage,
           len([cut FOR cut IN cuts IF cut < loan_amt]) AS bin
    FROM (SELECT *, (SELECT [sizes[ceil(k * n / 10)::BIGINT] FOR k IN range(1, 10)] FROM baseline)
                        AS cuts
          FROM loans)
), shares AS (
    SELECT vintage, loans, unnest(range(10)) AS bin,
           unnest([(coalesce(counts[b], 0) + 0.5) / (loans + 5) FOR b IN range(10)]) AS part
    FROM (SELECT vintage, count(*) AS loans, histogram(bin) AS counts FROM binned GROUP BY vintage)
)
SELECT v.vintage, v.loans, sum((v.part - b.part) * ln(v.part / b.part)) AS psi
FROM shares v JOIN shares b USING (bin)
WHERE v.vintage IS NOT NULL AND b.vintage IS NULL
GROUP BY ALL
