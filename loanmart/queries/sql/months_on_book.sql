SELECT refined.* EXCLUDE (installments_missed, first_missed_date, dpd) FROM ledger
