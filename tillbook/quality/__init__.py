"""Declarative data quality tests for the star schema, and audits for root cause analysis of failures."""
