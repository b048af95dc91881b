"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Each row is a separate document, even if its
id is null or duplicated. Columns added by an operator overwrite input columns of the same name; all
other input columns pass through unchanged, regardless of their names.
"""
