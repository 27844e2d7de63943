"""Risk models, fitted on fixed-size count tables that Spark aggregates from the loan portfolio."""
