"""Jobs that turn a document corpus into training data for language models.

Each module holds one operator: DataFrames in, DataFrames out, plus the thin job that applies
it to the stored tables. ``corpus_pipeline.py`` at the repository top chains five of them.
"""
