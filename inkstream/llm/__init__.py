"""Text corpus preparation for language-model training: filtering, deduplication, sanitising, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; some also use ``lang`` or ``source``. Operators
that add columns overwrite those of the same name and preserve the rest. Those that return a new table ignore extra
columns. Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
