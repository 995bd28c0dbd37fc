"""Operators for preparing language-model training text at corpus scale.

Every operator takes a DataFrame of documents (an identifier and a text
column) and returns a DataFrame.  ``queries`` applies each of them to the
``documents`` table of a folder of parquet tables.
"""
