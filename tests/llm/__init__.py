"""Tests for the corpus operators and pipeline. All test texts are synthetic."""
