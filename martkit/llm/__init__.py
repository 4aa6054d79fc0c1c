"""Preparation of text corpora for language-model training.

Every operator takes a ``documents`` DataFrame with ``doc_id`` and ``text``
(other columns are ignored unless named) and returns a DataFrame. Missing
texts count as empty, empty tables give empty results.
"""
