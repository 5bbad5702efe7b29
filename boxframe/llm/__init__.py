"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Each operator's docstring describes how it handles
nulls, empty text, ties and duplicate rows. The following applies to all operators:

- Text is processed in full regardless of length, and an empty input produces an empty result.
- Other columns never affect the result. Columns added by an operator overwrite input columns with the same name.
- Intermediate results are written to the session's checkpoint directory, so they survive executor loss.

Nothing else in the library imports this package.
"""
