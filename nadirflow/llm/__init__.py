"""Prepare text corpora for language-model training: filtering, deduplication and layout.

Nothing else in the library depends on this subpackage.
"""
