"""Reports and audits computed from validated rows."""
