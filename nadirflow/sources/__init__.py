"""Data sources and sinks: directories, topics, catalog tables and databases."""
