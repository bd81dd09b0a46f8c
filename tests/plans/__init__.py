"""Tests for ``clickmill.plans``."""
