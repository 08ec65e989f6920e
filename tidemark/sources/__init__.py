"""Readers and writers: delivered lines, delivered files, the raw log and the entity tables."""
