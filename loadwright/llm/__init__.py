"""Prepare text corpora for language-model training.

Each operator is a module of DataFrame transformations. Unless documented otherwise, an operator
preserves all input rows and columns and appends its result columns, replacing any input column of
the same name. `queries` applies the operators to a data directory.
"""
