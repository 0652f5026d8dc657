"""Prepare a text corpus for language-model training: filter, deduplicate, decontaminate, pack.

Operators take documents with an integer ``doc_id`` and a ``text``. Unless a module says otherwise:

- Every input row is returned once, with the operator's columns added. Input columns with the same
  names are overwritten, and all others are preserved. Empty input produces empty output.
- Null text is treated as empty, and long texts are never truncated.
- Where order matters, documents are sorted by id ascending, nulls last.
- Rows with the same id and text are treated as one document and all get the same result.
"""
