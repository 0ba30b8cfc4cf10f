"""Stacking: a single regression across all tickers that combines the base forecasts with market data."""
