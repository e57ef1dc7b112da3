"""Table loading, text scans, feed parsing, lookups and sinks."""
