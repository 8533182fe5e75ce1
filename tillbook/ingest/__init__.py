"""Ingest landed CSV and JSON Lines files into typed raw tables."""
