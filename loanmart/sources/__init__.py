"""Readers and writers for ledger files and tables, snapshot stores and scratch storage."""
