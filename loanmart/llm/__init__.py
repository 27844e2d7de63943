"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Functions named `with_...` preserve all
input rows and add columns, overwriting any existing columns with the same names.
"""
