"""Readers that normalize each input type to one schema, regardless of where it is stored."""
