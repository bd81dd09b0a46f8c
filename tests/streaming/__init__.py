"""Tests for ``clickmill.streaming``."""
