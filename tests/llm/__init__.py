"""Tests for the corpus operators. All texts, insults and licence notices are synthetic or quoted for testing."""
