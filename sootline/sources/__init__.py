"""Sources and sinks: tables, landed CSV files, feed responses and the live feed."""
