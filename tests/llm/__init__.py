"""Tests for the text operators. All texts, labels and URLs are synthetic."""
