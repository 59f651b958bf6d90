"""Query plans over the ticketing tables, grouped by what they serve:
reports, lookups and connection search, rule validation, data-quality checks,
booking, table maintenance, sample-data generation and approximate reports."""
