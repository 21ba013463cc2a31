"""Preparation of text corpora for language-model training.

Operators over a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and its companions: toxicity and quality scoring, duplicate and
benchmark-leak removal, personal-data detection, mixing, sharding and
language-model scoring. Nothing outside this subpackage imports it.
"""
