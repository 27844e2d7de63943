WITH cells AS (
    SELECT file_id, is_header, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS v
    FROM csv_rows
), tested AS (
    SELECT *, regexp_replace(v, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
           regexp_full_match(v, '[+-]?\d+') AS whole,
           TRY_CAST(regexp_extract(bare, '^\d{4}-\d\d?-\d\d?') AS DATE) IS NOT NULL AS real_day
    FROM cells WHERE NOT is_header AND v IS NOT NULL
), fits AS (
    SELECT file_id, column_no, count(*) AS value_count,
           CASE WHEN bool_and(whole AND TRY_CAST(v AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(whole AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(bare, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan'))
                    THEN 'double'
                WHEN bool_and(real_day AND regexp_full_match(bare, '\d{4}-\d\d?-\d\d?')) THEN 'date'
                WHEN bool_and(real_day AND regexp_full_match(
                    bare, '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
                    THEN 'timestamp'
           END AS inferred_type
    FROM tested GROUP BY file_id, column_no
)
SELECT file_id, column_no, v AS column_name, coalesce(inferred_type, 'string') AS inferred_type,
       coalesce(value_count, 0) AS value_count
FROM cells LEFT JOIN fits USING (file_id, column_no)
WHERE is_header
