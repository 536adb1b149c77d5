"""The market-data store and its maintenance jobs."""
