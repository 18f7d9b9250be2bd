"""Data sources and sinks: exports, record files, scratch storage and warehouses."""
