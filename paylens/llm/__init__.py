"""Operators that prepare text for training language models, one module each.

Nothing else in the library depends on this package. Every operator takes DataFrames and
returns DataFrames; ``paylens.llm.jobs`` applies them to the tables of a folder.
"""
