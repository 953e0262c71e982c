"""Data sources and sinks: landing files, the quote feed and the store."""
