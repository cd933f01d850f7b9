"""Detect, record and recover revenue leakage on a sales platform."""

__version__ = "0.1.0"
