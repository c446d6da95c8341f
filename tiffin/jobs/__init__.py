"""Warehouse load jobs: daily snapshots, hourly facts and orphan retries."""
