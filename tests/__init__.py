"""Tests for the roadflow library."""
