"""Tests for the staffcast library."""
