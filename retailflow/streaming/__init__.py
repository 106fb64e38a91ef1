"""Structured Streaming jobs over store folders: files are loaded as they land."""
