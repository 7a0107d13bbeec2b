"""Test suite for macrofolio."""
