"""Audit logic implemented as DataFrame transformations, independent of the storage layer."""
