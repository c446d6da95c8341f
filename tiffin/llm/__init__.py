"""Text corpus preprocessing for language model training.

The operators take document DataFrames with an integer `doc_id`, a `text` and, where needed, `lang` and `source`
columns. All columns are nullable and duplicate rows are allowed; each operator documents how it handles both.
"""
