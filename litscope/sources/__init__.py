"""Sources and sinks: input tables, the service's XML responses, the store and published reports."""
