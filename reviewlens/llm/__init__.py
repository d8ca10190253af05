"""Prepare a text corpus for language model training: filter, deduplicate, mask, mix and pack.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows and
columns, and an output column overwrites an input column of the same name. Texts are never
truncated, and an empty input produces an empty result with the same output columns.
"""
