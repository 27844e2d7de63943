SELECT a.loan_id, (a.snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
       (b.snapshot_date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', gap_start, gap_end) + 1)::INT AS months_missing,
       a.mob < 6 AND b.mob > 6 AS hides_label
FROM panel a ASOF JOIN panel b ON a.loan_id = b.loan_id AND a.snapshot_date < b.snapshot_date
WHERE gap_start <= gap_end
