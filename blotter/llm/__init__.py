"""Operators for preparing language-model training data: cleaning, deduplicating, scoring and mixing text."""
