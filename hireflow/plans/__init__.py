"""Composed jobs (several operators with their writes) and standard runs over stored tables."""
