"""Readers and writers: landing tables, file inventories, the fact loader and sinks."""
