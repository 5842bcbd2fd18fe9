"""Output sinks: atomically published tables, and CSV and GeoJSON exports."""
