"""Tests for rowferry."""
