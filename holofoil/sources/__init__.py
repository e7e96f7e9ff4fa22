"""Scans and sinks: landed tables, JSON feed documents, CSV lists and the warehouse."""
