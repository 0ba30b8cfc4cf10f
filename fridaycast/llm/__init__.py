"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. See :mod:`fridaycast.llm.documents`
for how nulls, duplicate rows and extra columns are handled. Embedding operators take ``vec_id`` and ``embedding``
columns instead; see :mod:`fridaycast.llm.vectors`.
"""
