"""Text corpus preparation for language model training: cleaning, filtering, deduplication and tokenization.

Unless documented otherwise, operators preserve all input rows and columns and append their output columns,
overwriting any input column of the same name. Null text is treated as an empty string.
"""
