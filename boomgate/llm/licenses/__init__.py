"""Licence detection in text. ``signatures`` defines the ordered rules, and ``scan`` applies them."""
