"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame interface and one query that applies it to
the `documents` table of a folder. Rows and their extra columns pass through the operators;
a column an operator adds replaces an input column of the same name.
"""
