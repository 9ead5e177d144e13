"""Barcode scans and RFID chips."""
