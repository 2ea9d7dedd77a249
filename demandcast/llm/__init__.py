"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this subpackage.  Each module holds one
operator and the job that applies it to the ``documents`` table.
"""
