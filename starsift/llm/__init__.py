"""Corpus preparation for language model training: filtering, deduplication, redaction, mixing and packing.

Also supports corpus search and source comparison. Apart from the helpers ``batches`` and ``terms``, each module
defines one DataFrame-to-DataFrame operator, followed by a job that applies it to the tables in a data directory.
Documents have ``doc_id`` (bigint) and ``text`` columns. Nothing else in the library depends on this package.
"""
