"""Tiffin: load, validate and query a food-delivery data warehouse on Spark."""

__version__ = "0.1.0"
