"""Operators that turn a raw corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a document is identified by the composite key of id and text, so duplicate rows count as one document
  and get the same result; a null id is a valid id and sorts last;
- empty input produces an empty result;
- other columns pass through regardless of name, except that an output column overwrites one with the same name.
"""
