"""SCD Type 2 history tables for master data, the dimensions built from them, and change analysis."""
