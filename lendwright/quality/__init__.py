"""Read-only data quality checks and audits that report problems in the tables and feeds."""
