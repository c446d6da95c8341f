"""Plans for the PII vault, masking and processing contact data without exposing it."""
