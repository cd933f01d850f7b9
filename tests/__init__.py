"""Tests for the library. All sales, people and messages in the test data are fictional."""
