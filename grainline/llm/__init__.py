"""Operators that prepare a text corpus for training language models.

Inputs are document DataFrames with a ``doc_id`` (long), a ``text`` and any other columns. Unless documented
otherwise, null text is treated as empty, empty input produces empty output, and an output column replaces
an input column of the same name. Texts are never split for processing, so a task's memory usage scales
with its longest text rather than with the size of its partition.
"""
