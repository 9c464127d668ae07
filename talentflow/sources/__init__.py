"""Sources and sinks: recruiting tables, raw export files, lake tables, event feed lines."""
