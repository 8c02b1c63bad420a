"""Read-only data quality audits of the ledger, staging, lookup and fact tables."""
