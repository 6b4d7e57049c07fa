"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: main-text extraction,
near-duplicate groups of texts and of vectors, nearest neighbours, quality
and toxicity scores, personal data, secrets, chat formatting, sequence packing,
subword encoding, filter audits and hard negatives. `queries` applies them to the tables of a data folder.
"""
