"""Jobs that load, correct and publish stored tables."""
