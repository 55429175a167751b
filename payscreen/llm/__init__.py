"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables of a corpus folder.
"""
