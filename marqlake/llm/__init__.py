"""Operators for preparing text corpora: fingerprints, deduplication, mixing,
quality, language, personal data and tokens.

Nothing else in the library imports this subpackage.
"""
