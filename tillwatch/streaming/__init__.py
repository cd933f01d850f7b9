"""Audits and running totals on Structured Streaming, built from the same code as the batch jobs.

Each ``start_`` function starts a query or resumes it from its checkpoint. No query has a watermark:
late rows are never dropped, and duplicates are detected against the store however late they arrive.
"""
