"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions with documented
parameters; ``queries`` applies them to the tables of a data folder.
"""
