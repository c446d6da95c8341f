"""Fact tables, orphan tables and denormalized views for analysts."""
