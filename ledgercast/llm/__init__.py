"""Operators for preparing text corpora for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reporting operators
return only their own output columns; operators that filter or transform documents preserve every input column,
regardless of its name. Null text is treated as an empty string, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
