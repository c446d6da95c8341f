"""Independent DuckDB SQL reference implementations that define the expected results of the corpus queries."""

from pathlib import Path


def statement(query_name: str) -> str:
    return Path(__file__).with_name(f"{query_name}.sql").read_text()
