"""Data sources and sinks: file storage, topics, the catalog and the warehouse."""
