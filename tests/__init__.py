"""Tests for the vicinal library."""
