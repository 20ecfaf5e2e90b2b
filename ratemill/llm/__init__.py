"""Operators that prepare a text corpus for training language models: filter, deduplicate, decontaminate, tokenize.

Nothing else in the library depends on this package.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- All input rows and columns are preserved. Output columns overwrite input columns with the same name.
- Null text is treated as an empty string, and text is never truncated.
- Rows with the same ID and text get the same result. Rows with the same ID but different text are distinct documents.
- Rows with a null ID cannot be ordered within the corpus, so cross-document operators pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
