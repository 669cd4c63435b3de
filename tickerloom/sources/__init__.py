"""Data sources and sinks: tables, directories, the web, message topics and search services."""
