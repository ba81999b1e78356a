"""Parse repository catalog exports, keep the catalog up to date, and join it with the log."""
