"""Persisted results that batch jobs update incrementally and resume from after a restart."""
