"""Reading and writing: source tables, lake tables, topic records, JSON files, telemetry
dumps and bucketed stores."""
