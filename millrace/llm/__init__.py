"""Training data preparation for language models: deduplication, filtering, scoring, formatting and tokenization.

Operators take a DataFrame with one of three schemas: documents (``doc_id``, ``text``), embeddings (``vec_id``,
``embedding``, ``label``) or conversations (``conv_id``, ``turn``, ``role``, ``text``). Other columns are never read,
regardless of their names. Nothing else in the library depends on this subpackage.
"""
