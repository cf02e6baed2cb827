"""Storage layer for locating, reading, overwriting and merging tables."""
