"""Prepare language model training data from a document corpus.

Every operator takes a DataFrame with a bigint `doc_id` and a string `text`, and follows these rules:

- Null text is treated as an empty string. Input text is never truncated, regardless of length.
- Where order matters, rows are ordered by `doc_id` ascending, with nulls last. Rows with the same ID
  are tied: none precedes another.
- Every input row is processed, so duplicate rows produce duplicate results. Empty input produces empty output.
- Other columns never affect the result. Operators that append columns to their input pass other columns
  through regardless of name, except that an output column overwrites an input column of the same name.
"""
