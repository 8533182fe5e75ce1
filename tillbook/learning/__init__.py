"""Models trained on the sales fact table: customer segmentation, fraud scoring and revenue forecasting."""
