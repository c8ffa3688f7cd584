"""Reading the landed feeds and writing stored tables."""
