"""Predefined pipelines. Each plan takes a SparkSession and an input data directory, and returns a DataFrame.

Plans that write also accept a warehouse `root`. If it is omitted, they start from a new, empty
warehouse; if the same root is reused, they resume from its stored state.
"""
