"""Sources and sinks: tables with declared schemas, the CSV feed and restart-safe stores."""
