"""Warehouse batch jobs and reports, organized by business domain."""
