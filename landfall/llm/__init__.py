"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with its own general interface; ``landfall.llm.queries`` applies them to
whole tables, and ``corpus_pipeline`` at the top of the repository chains several of them.
"""
