"""Readers and writers for input tables, CSV exports, published outputs and snapshot tables."""
