"""Plans for validation, quarantine and source data quality reports."""
