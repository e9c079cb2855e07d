"""Operators that turn a collection of documents into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Documents are rows with an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
* Every row counts as a document, including duplicate rows and rows with a null ``doc_id``.
* Output columns overwrite input columns of the same name. Other input columns never affect the
  result, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
