"""Operators for preparing language-model training text.

Language identification, quality rules, near-duplicate detection, source
mixing, byte-level BPE, n-gram scoring, toxicity, licence scans, vector search
and chat formatting. Nothing else in the library imports this subpackage.
"""
