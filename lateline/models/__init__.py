"""Models trained on Silver: prediction, forecasting, route clustering and disruption detection."""
