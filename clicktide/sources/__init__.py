"""Event sources and sinks: stored tables, text lines, Kafka topics and SQL views."""
