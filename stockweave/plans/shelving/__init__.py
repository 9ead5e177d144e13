"""Shelving: queue pieces from ERP stock and plan their putaway."""
