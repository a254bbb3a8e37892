"""Tests for the sellby library."""
