"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is never truncated.
- An operator that adds columns overwrites only its own output columns and preserves all others, regardless of name.
- Every input row gets its own result, even if its id is null or duplicated. Empty input produces empty output.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so jobs tolerate executor loss.

Nothing else in the library depends on this package.
"""
