"""Readers and writers for the landed, staged, warehouse and mart tables."""
