"""Sources and sinks: landed files, raw and derived tables, exactly-once writes."""
