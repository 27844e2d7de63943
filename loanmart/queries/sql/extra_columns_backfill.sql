WITH extra AS (
    SELECT DISTINCT column_name
    FROM (SELECT unnest(names) AS column_name, [lower(w) FOR w IN wanted] AS own
          FROM csv_files WHERE len(missing || repeated) = 0)
    WHERE NOT list_contains(own || ['mob', 'installments_missed', 'first_missed_date', 'dpd'],
                            column_name)
), records AS (
    SELECT names, fields, fields[list_position(names, 'loan_id')] AS loan_id,
           regexp_extract(
               fields[list_position(names, 'snapshot_date')],
               '^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T]00?(?::00?(?::00?(?:\.0*)?)?)?)?)?)?'
               || '[[:space:]]*$', ['y', 'm', 'd']) AS p,
           TRY_CAST(p['y'] || '-' || coalesce(nullif(p['m'], ''), '1')
                        || '-' || coalesce(nullif(p['d'], ''), '1') AS DATE) AS snapshot_date,
           [coalesce(nullif(TRY_CAST(regexp_extract(
                fields[list_position(names, amount)],
                '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)[[:space:]]*$', 1)
                AS FLOAT), 'NaN'::FLOAT), 0)::DOUBLE FOR amount IN ['overdue_amt', 'due_amt']] AS amounts,
           TRY_CAST(ceil(amounts[1] / nullif(amounts[2], 0)) AS INT) AS missed
    FROM csv_rows JOIN csv_files USING (file_id)
    WHERE NOT is_header AND len(missing || repeated) = 0
), cells AS (
    SELECT *, fields[list_position(names, column_name)] AS v,
           regexp_replace(v, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
           regexp_full_match(v, '[+-]?\d+') AS whole,
           TRY_CAST(regexp_extract(bare, '^\d{4}-\d\d?-\d\d?') AS DATE) IS NOT NULL AS real_day
    FROM records, extra
), types AS (
    SELECT column_name,
           CASE WHEN bool_and(whole AND TRY_CAST(v AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(whole AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(bare, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan'))
                    THEN 'double'
                WHEN bool_and(real_day AND regexp_full_match(bare, '\d{4}-\d\d?-\d\d?')) THEN 'date'
                WHEN bool_and(real_day AND regexp_full_match(
                    bare, '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
                    THEN 'timestamp'
           END AS inferred
    FROM cells WHERE v IS NOT NULL GROUP BY column_name
)
SELECT loan_id, snapshot_date,
       CASE WHEN amounts[1] <= 0 THEN 0
            WHEN missed > 0 THEN snapshot_date - CAST(snapshot_date - to_months(
                least(missed, 12 * year(snapshot_date) - 12)::INT) AS DATE)
       END::INT AS dpd,
       column_name, coalesce(inferred, 'string') AS column_type,
       CASE WHEN column_type IN ('int', 'bigint', 'double')
            THEN coalesce(nullif(TRY_CAST(bare AS DOUBLE), 'NaN'::DOUBLE), 0) END AS number_value,
       CASE column_type WHEN 'string' THEN v
                        WHEN 'date' THEN TRY_CAST(bare AS DATE)::VARCHAR
                        WHEN 'timestamp' THEN TRY_CAST(bare AS TIMESTAMP)::VARCHAR END AS text_value
FROM cells LEFT JOIN types USING (column_name)
WHERE snapshot_date IN (FROM months)
