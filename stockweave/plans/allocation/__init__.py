"""Allocation of on-hand stock to queued orders."""
