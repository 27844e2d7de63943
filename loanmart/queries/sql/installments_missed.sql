SELECT refined.* EXCLUDE (first_missed_date, dpd) FROM ledger
