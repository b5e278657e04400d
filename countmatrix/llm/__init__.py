"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own general interface, plus a thin
job of (spark, folder) that applies it to the delivered tables.
"""
