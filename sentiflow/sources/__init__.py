"""Typed readers of the landed tables and file sinks."""
