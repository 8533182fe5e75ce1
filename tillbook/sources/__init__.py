"""Readers and writers for raw Parquet deliveries, landed text files and warehouse tables."""
