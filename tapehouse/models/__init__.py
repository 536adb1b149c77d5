"""Models trained on stored tick data."""
