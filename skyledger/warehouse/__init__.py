"""Warehouse storage: Parquet tables, the load ledger and the flight staging area."""
