"""Sources and sinks: catalog tables, text files, topics, keyed tables and collections."""
