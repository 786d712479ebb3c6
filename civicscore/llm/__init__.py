"""Preparing text corpora for language-model training on Spark.

Each module holds one operator that takes and returns DataFrames: language
identification, benchmark decontamination, quality rules, toxicity spans, token files,
sharding, near-duplicate groups, sequence packing, chat windows, repeated line chunks, source
divergence, importance resampling and text fingerprints.
"""
