"""Models trained on the fact tables for delay attribution and for order and ticket risk prediction."""
