"""Plans for delivery and support service-level reports."""
