"""Preparing text corpora for language-model training.

One module for each operator: language identification, nearest-neighbour
search, sharding, packing, toxicity scoring, personal data, near-duplicate
detection, source mixing, fingerprints and secrets. Every operator takes a
DataFrame and returns one; the functions of ``(spark, folder)`` at the end of
a module apply it to the ``documents`` or ``embeddings`` table of a folder.
"""
