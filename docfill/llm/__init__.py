"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents, pages or embeddings,
and the query that applies it to the stored table of that name. The operators
take any DataFrame with the columns they name; other columns pass through or
are ignored, whatever they are called.
"""
