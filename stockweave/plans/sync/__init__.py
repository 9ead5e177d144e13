"""Recurring synchronisation of the work tables with the ERP."""
