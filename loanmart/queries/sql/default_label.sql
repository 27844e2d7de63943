SELECT * EXCLUDE (bad, stage), bad AS label FROM flagged WHERE mob = 6
