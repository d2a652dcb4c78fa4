"""Main text extraction from web pages, using a linear-chain conditional random field to classify text blocks.

``blocks`` splits a page into leaf blocks, ``features`` computes their features, ``crf`` implements the model,
``primer`` generates labelled pages in common layouts, and ``extraction`` runs training and inference with Spark.
"""
