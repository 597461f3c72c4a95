"""Models trained on viewing data: conversions, forecasts, recommendations and curve shapes."""
