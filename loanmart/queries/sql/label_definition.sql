SELECT * EXCLUDE (bad, stage), bad AS label, '30dpd_6mob' AS label_def FROM flagged WHERE mob = 6
