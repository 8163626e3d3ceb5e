"""Corpus preprocessing for language model training.

Operators take a DataFrame of documents (`doc_id`, `text`), web pages or embeddings.
Unless documented otherwise:

- texts are processed without truncation, and null text is treated as empty;
- empty input produces an empty result;
- extra columns are passed through or ignored, and are overwritten if they share a name with an output column.

`jobs` applies each operator to the tables in an input directory. Nothing else in the library imports
this package.
"""
