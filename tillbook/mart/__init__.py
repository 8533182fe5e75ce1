"""The persisted star schema: scheduled refresh, plus loads and repairs of the sales fact table."""
