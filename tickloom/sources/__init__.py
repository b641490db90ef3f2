"""Landed tables: schemas, readers, bar landing and sinks."""
