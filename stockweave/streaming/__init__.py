"""Incremental updates to the work tables using Structured Streaming.

Scans can reach the ERP days late and must still be counted, so no stream uses a watermark to drop
late data. Instead, each micro-batch merges its changes into a stored table.
"""
