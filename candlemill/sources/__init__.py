"""Readers for raw market data, and the tables that jobs write."""
