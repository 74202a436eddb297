"""Tests for the text operators. All texts, pages and chat turns are synthetic."""
