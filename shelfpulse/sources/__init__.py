"""Sources and sinks: input tables, API replies stored as text, and files."""
