"""Data sources and sinks: tables, point files and the shared workspace directory."""
