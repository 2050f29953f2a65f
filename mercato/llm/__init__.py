"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to the tables of one folder.  Nothing outside this
subpackage imports it.
"""
