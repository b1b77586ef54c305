"""Training data preparation for language models: identify, deduplicate, scrub, score, tokenize, pack and search.

Nothing else in the library depends on this package. See its README.md for an overview of the operators.
"""
