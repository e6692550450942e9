"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of an input folder and ``corpus_pipeline`` at the top of
the repository chains five of them into one run.
"""
