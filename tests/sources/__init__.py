"""Tests for ``clickmill.sources``."""
