"""Jobs that backtest signals and report on the results."""
