"""Text corpus preparation for language model training: filtering, deduplication, tokenization and search.

Each operator module takes and returns DataFrames; `queries` applies the operators to a directory of tables.
Spark handles partitioning and shuffling, and each task processes its rows in Arrow batches of bounded size.

Unless documented otherwise, an operator returns its input rows with additional columns. Existing columns pass
through unchanged unless a new column of the same name overwrites them. Empty input produces empty output.
"""
