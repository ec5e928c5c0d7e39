"""Operators for preparing LLM training data: filtering, deduplication, scoring, packing and formatting."""
