"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Operators that preserve
input columns append their output columns, replacing any input columns with the same names.
Each operator's docstring describes how it handles nulls, empty strings and duplicate rows.

Nothing else in the library imports this package, so it can be excluded from a deployment.
"""
