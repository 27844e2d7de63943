SELECT * EXCLUDE (bad, stage) FROM cohort
