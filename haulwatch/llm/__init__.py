"""Operators that prepare text corpora, conversations and embeddings for training language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and long text is processed without truncation.
* An empty input DataFrame produces an empty result.
* Operators ignore columns that they do not reference. When input columns are passed through, an added
  column overwrites an input column of the same name.
"""
