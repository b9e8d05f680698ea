"""Operators that turn crawled pages and raw documents into a training corpus.

Each module holds one operator with a general interface; ``queries`` applies
them to the landed tables, and ``corpus_pipeline`` at the top of the repository
chains several of them.  Nothing else in the library imports this package.
"""
