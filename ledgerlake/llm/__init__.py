"""Preparing text corpora for language-model training as Spark jobs.

Each module holds one operator over a table of documents or web pages:
packing, quality rules, main-text extraction, web archives, language
identification, URL filters, near-duplicate groups, byte-pair encoding,
fingerprints, token counts, vector clusters, periodic runs and quality
scores.  Operators read only the columns they are told about and return their
own, so further columns of the input never clash with theirs.  ``jobs`` runs
them over the tables of a folder.
"""
