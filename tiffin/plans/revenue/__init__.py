"""Plans for revenue, refund and customer reports."""
