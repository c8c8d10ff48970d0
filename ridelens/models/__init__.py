"""Classifiers for detecting unsafe trips and readings, and model persistence."""
