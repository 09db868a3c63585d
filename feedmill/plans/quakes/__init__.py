"""Earthquake CSV files and reports: format conversion, validation and the merged catalogue."""
