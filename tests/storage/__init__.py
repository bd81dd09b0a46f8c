"""Tests for ``clickmill.storage``."""
