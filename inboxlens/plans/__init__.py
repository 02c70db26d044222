"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame."""
