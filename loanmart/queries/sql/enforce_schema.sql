SELECT typed.* FROM ledger
