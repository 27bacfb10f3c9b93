"""Sources and sinks: saved API pages, the landing area, tables and marks."""
