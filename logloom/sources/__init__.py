"""Sources and sinks: tables, text files, byte chunks, streams and delivery."""
