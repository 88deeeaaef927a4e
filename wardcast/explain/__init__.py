"""Shapley attributions and feature rankings."""
