"""Data sources and sinks: tables, file directories, topics and exports."""
