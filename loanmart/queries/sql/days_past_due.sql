SELECT refined.* FROM ledger
