"""Structured Streaming jobs. Each resumes from its output folder on restart."""
