"""Batch jobs that modify an audit store.

Each job takes paths and a run timestamp, commits its writes atomically, and returns its results.
Jobs are safe to rerun, whether the previous run completed or was interrupted. Functions that take
an open ``Store`` are steps shared by jobs and streams; the caller is responsible for committing.
"""
