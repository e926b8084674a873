"""Training data preparation for language models. Nothing else in the library depends on it.

``classifier``    quality classifier trained on hashed subword embeddings
``rules``         quality rules with weights estimated without labels
``masked_lm``     document pseudo-likelihood scoring under a model of the corpus
``jaccard``       near-duplicate text detection using a MinHash LSH forest
``vector_dedup``  near-duplicate embedding detection using a subspace pigeonhole join
``suffix_dedup``  duplicate passage detection using a range-partitioned suffix sort
``mixing``        source mixing at target weights, in low-discrepancy order
``packing``       fixed-length sequence packing with balanced attention cost
``chat``          conversation formatting, with loss masks and attachments
``warc``          content-addressed archiving of web captures
``queries``       entry points that run each of these on a directory of corpus tables
"""
