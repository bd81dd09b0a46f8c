"""Tests for ``clickmill.functions``."""
