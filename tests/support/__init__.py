"""Helpers for building test data and computing expected results without Spark."""
