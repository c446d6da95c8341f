"""Forecasting models for delivery times and ticket deadlines."""
