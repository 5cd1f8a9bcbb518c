"""Tests for the transitloom package."""
