"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Every operator takes a DataFrame of documents with at least ``doc_id`` and ``text``, and follows these conventions:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Every input row gets a result, including duplicate rows and rows with a null id. Empty input gives empty output.
- Where order matters, null ids sort last, and different texts with the same id are ordered by their hash.
- Results that include the input row nest it in the ``document`` struct to avoid column name collisions.
"""
