SELECT raw.* REPLACE (day AS snapshot_date), change_id FROM corrected WHERE day IS NOT NULL
