"""Readers: landed tables, staged sheet rows and raw spreadsheet files."""
