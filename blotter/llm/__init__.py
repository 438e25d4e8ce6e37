"""Preparing text corpora for training language models.

Each module holds one operator with a general interface over DataFrames of documents:
duplicate removal, language-model scoring, benchmark decontamination, tokenised output, language
and quality classification, fingerprints, similarity joins and source mixing.
"""
