"""Detect credentials in text using only built-in Spark functions.

``randomness`` tests whether a token looks randomly generated for its encoding, and ``scan`` finds the spans.
"""
