"""Tests for ``clickmill.operators``."""
