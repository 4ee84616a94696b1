"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every row gets its own result, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual schema;
- operators that return only computed results ignore extra columns. Operators that return the
  documents pass them through, except that an output column overwrites one of the same name.
"""
