"""Byte-pair encoding and decoding as streaming transducers.

``vocabulary`` loads a tokenizer file and computes the maximum lookahead of its merges. ``transducers`` provides the
encoder and decoder, which use constant memory regardless of text or word length. ``columns`` applies them to
DataFrame columns.
"""
