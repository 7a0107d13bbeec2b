"""Models for regression, forecasting, classification and clustering of economies."""
