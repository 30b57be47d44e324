"""Sources and sinks: stored tables, raw event files and exported documents."""
