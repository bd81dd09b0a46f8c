"""Tests for ``clickmill.models``."""
