"""Corpus preparation for language-model training data: scans, filters, near-duplicate groups,
archives, token encodings and scores over tables of documents or web pages.

Every module holds one operator with its own general interface; :mod:`cohortkit.llm.queries`
applies them to the standard corpus tables.
"""
