"""Tests for the quaybook library."""
