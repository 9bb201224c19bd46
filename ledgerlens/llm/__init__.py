"""Corpus operators for preparing language-model training data.

Each module holds one operator as DataFrame -> DataFrame functions over a
table of documents or web pages, and ``queries`` applies them to the tables in
a folder.  Nothing else in the library depends on this subpackage.
"""
