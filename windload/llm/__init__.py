"""Preparing text corpora for language-model training.

Each module holds one operator over whole tables of documents or web pages;
`queries` applies them to a folder of landed tables. Nothing else in the
library depends on this subpackage.
"""
