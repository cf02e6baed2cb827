"""Load raw exports into typed tables and merge them into the existing tables."""
