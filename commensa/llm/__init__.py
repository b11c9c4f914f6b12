"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and always process the full text. Unless
an operator documents otherwise:

- null text is treated as empty, and empty input gives empty output;
- every input row produces an output row, and duplicate rows of a document get the same result;
- a null ``doc_id`` sorts last;
- extra columns pass through, except that an output column overwrites an input column with the same name.

Nothing else in the library depends on this package.
"""
