"""Per-series forecasters and the walk-forward backtest that runs them."""
