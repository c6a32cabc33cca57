"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies them
to the tables of a folder, and ``corpus_pipeline.py`` at the top of the repository
chains them.
"""
