"""An exact self-join of documents on the Jaccard similarity of their word shingles.

``sets`` builds distinct shingle sets and prunes those that share too few shingles with the rest of the corpus.
``tiles`` ranks the shingles globally and determines which sets to compare. ``fragments`` partitions that ordering
into fragments, counts overlaps per fragment and sums them per pair. ``join`` is the public API.

The vertical partitioning follows Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics" (ICDE 2017). Shingles are compared by hash; for two texts of 20,000 words, the probability that a
collision changes their overlap by one is about one in a billion.
"""
