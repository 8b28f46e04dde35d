"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. End-to-end jobs are in :mod:`vecgroups.llm.jobs`.

Unless documented otherwise, an operator returns one row per input row (including duplicates), treats
null text as an empty string, and returns no rows for an empty DataFrame. Other columns are passed
through, except that output columns overwrite input columns of the same name.
"""
