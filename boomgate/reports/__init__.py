"""Analytical reports. Each takes an input layer, persisted or computed on demand, and returns a DataFrame."""
