"""Preparation of text corpora for language-model training: filters, deduplication, scoring and packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other columns) and reads
only the columns it names. Executors run some of the functions here, so on a cluster the package
must be importable there (for example through ``--py-files``).
"""
