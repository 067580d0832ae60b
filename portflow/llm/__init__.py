"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies the operators to
the tables of a corpus folder. Nothing else in portflow imports this package.

=====================  =========================================================
``substring_dedup``    removes word windows that an earlier document already has
``simhash_dedup``      groups documents whose SimHash fingerprints nearly agree
``decontamination``    finds benchmark questions, re-parameterised ones included
``source_mixing``      repeats or thins documents towards target source shares
``line_quality``       scores documents with a line-labelling random field
``language_id``        recognises languages by high-dimensional n-gram profiles
``token_counts``       counts tokens without keeping them
``token_packing``      packs token ids into fixed-length training rows
``vector_search``      nearest neighbours along shifted Hilbert curves
``warc``               writes and reads WARC archives
=====================  =========================================================
"""
