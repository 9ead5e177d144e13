"""Ingestion and reports for production orders and their phase bookings."""
