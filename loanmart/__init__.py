"""Spark jobs that turn a loan repayment ledger into default labels and credit-risk reports."""
