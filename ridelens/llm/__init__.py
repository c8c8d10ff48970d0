"""Text preprocessing for language-model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Null text is always
treated as empty. Columns added by an operator overwrite input columns with the same names.
"""
