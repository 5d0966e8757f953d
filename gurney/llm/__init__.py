"""Text corpus preparation for language-model training.

The operators take a table of documents with an integer ``doc_id`` and a ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- The output has one row per input row, so empty input produces empty output.
- Null text is treated as an empty string, and texts are never truncated.
- A row with a null or duplicate ``doc_id`` is still a separate document, and duplicate rows are
  counted individually.
- Columns that an operator does not require are ignored, regardless of their names.

Nothing else in ``gurney`` imports this package.
"""
