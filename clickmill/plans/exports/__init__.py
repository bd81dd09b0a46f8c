"""Reporting, typed loading and schema inference for CSV exports of the app's events."""
