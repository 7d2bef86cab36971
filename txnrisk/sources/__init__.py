"""Declared schemas, table readers and sinks."""
