"""Sources and sinks: table reads, landed CSV lines, schema checks, trial tables, models."""
