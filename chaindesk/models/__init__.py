"""Statistical and machine learning models for quotes and backtested signals."""
