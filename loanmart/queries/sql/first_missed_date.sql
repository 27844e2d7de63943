SELECT refined.* EXCLUDE (dpd) FROM ledger
