"""CSV import and export for exchanging data with other libraries."""
