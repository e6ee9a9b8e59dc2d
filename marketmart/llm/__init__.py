"""Operators for preparing text corpora: filtering, deduplication, fingerprints, scoring and tokenizing."""
