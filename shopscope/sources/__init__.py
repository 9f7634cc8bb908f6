"""Readers, schema checks and writers for order tables."""
