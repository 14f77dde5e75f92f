"""Data I/O: declared schemas, schema-validating readers and table storage."""
