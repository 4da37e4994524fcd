"""Preparation of training text for language models: filtering, deduplication, mixing, formatting and encoding.

Nothing else in the library imports this package.
"""
