"""Tests for the attrition jobs."""
