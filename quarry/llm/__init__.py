"""Operators for preparing training text: filtering, matching, scoring, encoding and packing documents."""
