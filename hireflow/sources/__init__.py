"""Sources and sinks: typed table scans, XML feeds, CSV export, payloads, files."""
