"""Operators for preparing language-model training text: one module per operator.

Every operator takes DataFrames and returns a DataFrame; each module also holds
the job that applies it to the ``documents`` table of a folder.
"""
