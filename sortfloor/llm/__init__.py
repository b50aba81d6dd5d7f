"""Operators that prepare text corpora for training language models.

Every operator is a Spark job over a table of documents (or pages): exact,
near and substring de-duplication, fingerprints, toxicity and language
scores, mixing by source, packing into sequences, and web archives.  Each
module holds one operator with its general interface and a query of
``(spark, data_dir)`` that applies it to a whole table.
"""
