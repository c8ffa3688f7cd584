"""Preparing text for language-model training: deduplication, filtering, mixing, tokenising.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and, where needed, ``lang`` or ``source``); ``jobs`` applies them to the
``documents`` table of a folder. Only the columns an operator names are read,
so tables may carry any others. Nothing outside this package depends on it.
"""
