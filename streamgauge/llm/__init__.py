"""Operators that turn a raw text corpus into training data for language models.

Text operators take a DataFrame with a ``text`` column; those that compare documents also require
an integer ``doc_id``. Unless documented otherwise, they preserve all input rows and columns and
add their own output columns, overwriting any input columns of the same name.
"""
