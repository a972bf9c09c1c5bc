"""Tests for the operators that prepare text for training."""
