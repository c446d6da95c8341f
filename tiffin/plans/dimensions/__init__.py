"""Slowly changing dimensions and the date dimension."""
