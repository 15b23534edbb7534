"""Operators that prepare text for training language models: filter, deduplicate, score and pack.

The rest of the library does not depend on this subpackage.
"""
