"""Operators for preparing text corpora: tokens, near-duplicates, filters, mixing and packing.

Nothing outside this subpackage imports it; it can be removed on its own.
"""
