SELECT * FROM silver WHERE mob = 6
