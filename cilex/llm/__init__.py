"""Operators that turn raw documents into training data for language models.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to
the standard tables and ``corpus_pipeline.py`` at the top of the repository
chains several of them.
"""
