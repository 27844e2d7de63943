-- The terms that all statements share. Ledger rows and changes are typed together.
WITH texts AS (
    SELECT change_id, posted_at, change_kind,
           nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS Customer_ID,
           nullif(COLUMNS('^(.*_date|tenure|.*_num|.*_amt|balance)$'), '') AS "\0"
    FROM (FROM loan_ledger UNION ALL BY NAME FROM ledger_changes)
), date_parts AS (
    SELECT *, regexp_extract(
               COLUMNS('^.*_date$'),
               '(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)([ T].*)?)?)?[[:space:]]*$',
               ['y', 'm', 'd', 'rest']) AS "\0_parts"
    FROM texts
), parsed AS (
    SELECT change_id, posted_at, change_kind, loan_id, Customer_ID,
           struct_pack(loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt,
                       due_amt, paid_amt, overdue_amt, balance, snapshot_date) AS raw,
           [TRY_CAST(nullif(p.y, '0000') || '-' || coalesce(nullif(p.m, ''), '1')
                                         || '-' || coalesce(nullif(p.d, ''), '1') AS DATE)
            FOR p IN [loan_start_date_parts, snapshot_date_parts]] AS dates,
           regexp_full_match(snapshot_date_parts.rest,
                             '([ T]0{1,2}(:0{1,2}(:0{1,2}(\.0*)?)?)?)?[[:space:]]*') AS at_midnight,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(
               COLUMNS('^tenure$|^installment_num$'),
               '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)[[:space:]]*$', 1)
               AS DOUBLE)) AS INT) AS "\0",
           TRY_CAST(regexp_extract(
               COLUMNS('^.*_amt$|^balance$'),
               '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan)[[:space:]]*$', 1)
               AS FLOAT) AS "\0"
    FROM date_parts
), all_typed AS (
    SELECT change_id, posted_at, change_kind, raw, CASE WHEN at_midnight THEN dates[2] END AS day,
           struct_pack(loan_id, Customer_ID, loan_start_date := dates[1], tenure, installment_num,
                       loan_amt, due_amt, paid_amt, overdue_amt, balance,
                       snapshot_date := dates[2]) AS typed
    FROM parsed
), all_filled AS (
    SELECT change_id, posted_at, change_kind, raw, day, typed,
           loan_id, Customer_ID, loan_start_date, snapshot_date,
           coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
           coalesce(nullif(COLUMNS('^.*_amt$|^balance$'), 'NaN'::FLOAT), 0) AS "\0"
    FROM (SELECT *, typed.* FROM all_typed)
), all_derived AS (
    SELECT *, installment_num AS mob,
           coalesce(TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INT), 0)
               AS installments_missed,
           CASE WHEN installments_missed > 0 THEN CAST(snapshot_date - to_months(
               least(installments_missed, 12 * year(snapshot_date) - 12)::INT) AS DATE)
           END AS first_missed_date,
           CASE WHEN overdue_amt > 0 THEN (snapshot_date - first_missed_date)::INT ELSE 0 END AS dpd
    FROM all_filled
), all_rows AS (
    -- Each row in its three forms: `raw` text, `typed`, and `refined` as in silver.
    SELECT change_id, posted_at, change_kind, day, raw, typed,
           struct_pack(loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt,
                       due_amt, paid_amt, overdue_amt, balance, snapshot_date, mob,
                       installments_missed, first_missed_date, dpd) AS refined
    FROM all_derived
), ledger AS (
    FROM all_rows WHERE change_id IS NULL
), changes AS (
    FROM all_rows WHERE change_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), valid_changes AS (
    FROM changes
    WHERE change_kind IN ('insert', 'update', 'delete')
      AND raw.loan_id IS NOT NULL AND day IS NOT NULL
), corrected AS (
    SELECT l.* FROM ledger l
    ANTI JOIN valid_changes c ON l.raw.loan_id = c.raw.loan_id AND l.day = c.day
    UNION ALL
    FROM valid_changes
    QUALIFY change_kind <> 'delete' AND row_number() OVER (
        PARTITION BY raw.loan_id, day ORDER BY posted_at DESC, change_id DESC) = 1
), months AS (
    SELECT m::DATE AS snapshot_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(m)
), requested_months AS (
    SELECT request_id,
           unnest(generate_series(date_trunc('month', TRY_CAST(start_date AS DATE)),
                                  TRY_CAST(end_date AS DATE),
                                  INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM backfill_requests
    WHERE regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?')
      AND regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?')
), bronze AS (
    SELECT raw.* REPLACE (day AS snapshot_date) FROM ledger WHERE day IN (FROM months)
), daily_silver AS (
    SELECT refined.* FROM ledger WHERE day IS NOT NULL
), silver AS (
    FROM daily_silver WHERE snapshot_date IN (FROM months)
), flagged AS (
    SELECT *, coalesce(dpd >= 30, false)::INT AS bad,
           least(greatest(installments_missed, 0), 3) AS stage
    FROM silver
), gold AS (
    SELECT loan_id, Customer_ID, bad AS label, '30dpd_6mob' AS label_def, snapshot_date
    FROM flagged WHERE mob = 6
), cohort AS (
    FROM flagged WHERE loan_start_date < DATE '2024-01-01'
), panel AS (
    FROM flagged WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date
        ORDER BY overdue_amt DESC, Customer_ID DESC NULLS LAST, loan_start_date DESC NULLS LAST,
                 tenure DESC, installment_num DESC, loan_amt DESC, due_amt DESC, paid_amt DESC,
                 balance DESC) = 1
), moves AS (
    SELECT a.snapshot_date, a.stage AS from_stage, coalesce(b.stage, -1) AS to_stage, a.balance
    FROM panel a
    LEFT JOIN panel b
      ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
    WHERE a.snapshot_date < DATE '2024-12-01'
), transitions AS (
    SELECT from_stage::INT AS from_stage, coalesce(to_stage, from_stage)::INT AS next_stage,
           count(to_stage) AS observed,
           count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS chance
    FROM range(-1, 4) AS t(from_stage) LEFT JOIN moves USING (from_stage)
    GROUP BY from_stage, to_stage
), csv_rows AS (
    SELECT file_id, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM ledger_csv_lines WHERE trim(csv_line, ' ') <> ''
), csv_headers AS (
    SELECT file_id, fields AS header, [lower(f) FOR f IN fields] AS names,
           ['loan_id', 'Customer_ID', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
            'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'] AS wanted
    FROM csv_rows WHERE is_header
), csv_files AS (
    SELECT *, [w FOR w IN wanted IF len([n FOR n IN names IF n = lower(w)]) = 0] AS missing,
           [w FOR w IN wanted IF len([n FOR n IN names IF n = lower(w)]) > 1] AS repeated
    FROM csv_headers
)
