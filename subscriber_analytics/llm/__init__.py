"""Operators and pipeline for preparing language-model training text."""
