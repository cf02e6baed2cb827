"""Batch versions of the website's per-request lookups, computed for all users and pages."""
