"""Trending videos: ingest raw CSV and JSON files into a cleaned table and build reports from it."""
