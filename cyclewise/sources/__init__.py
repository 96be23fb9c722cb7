"""Readers and writers: landed tables, raw text uploads, zip archives, life series and table sinks."""
