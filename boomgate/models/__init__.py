"""Capacity planning models. Accesses are aggregated in Spark before any model is fitted."""
