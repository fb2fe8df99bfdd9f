"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents (``doc_id``,
``text`` and any other columns): quality scoring and rules, near-duplicate and
repeated-passage removal, personal data, fingerprints, language-model scores,
tokenisation and packing. Every operation works on whole texts and on the
whole table.
"""
