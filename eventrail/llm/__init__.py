"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents or pages:

  surrogates     personal data replaced by keyed look-alikes
  pagetext       main text of web pages
  credentials    secrets, and credentials split over several parts
  licenses       license notices inside documents
  simhash        near-duplicate groups by SimHash fingerprint
  tokenfile      token ids in ORC files
  packing        token sequences of fixed capacity
  langid         language of a text
  contamination  benchmark passages inside documents
  linefreq       repetition rules and lines repeated across documents

``queries`` applies them to the tables of a data folder.
"""
