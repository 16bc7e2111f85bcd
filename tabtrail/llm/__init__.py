"""Web text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""
