"""Exact and sketch-based activity metrics over the app's event documents."""
