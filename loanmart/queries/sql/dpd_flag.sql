SELECT * EXCLUDE (bad, stage), bad AS dpd_flag FROM cohort
