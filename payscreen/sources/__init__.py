"""Reading and writing: stored tables, message topics and alert sinks."""
