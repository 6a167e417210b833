"""Text preprocessing for language-model training: filtering, deduplication, scrubbing, encoding and sharding.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` where documents are compared. Unless
a docstring says otherwise, they all handle edge cases the same way:

- Every input row produces one output row, including duplicates, and empty input produces empty output.
- Null text is treated as empty. A null or duplicate id is passed through like any other value.
- Other columns are passed through unchanged, except that an output column replaces one of the same name.
- Each text is processed in full, regardless of length. It must fit in a task's memory several times over.
"""
