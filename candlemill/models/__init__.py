"""Models that predict price direction six bars ahead, and their validation utilities."""
