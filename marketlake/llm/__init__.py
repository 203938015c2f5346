"""LLM training data preparation: filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator processes full
texts and documents how it handles nulls, duplicate rows and extra columns. Intermediate tables are
written under ``spark.checkpoint.dir``, so losing an executor reruns only its in-flight tasks.

The rest of the library does not depend on this package.
"""
