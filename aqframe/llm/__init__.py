"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface;
:mod:`aqframe.llm.queries` applies them to whole stored tables.  Nothing
outside this subpackage imports it.
"""
