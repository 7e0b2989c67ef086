"""Operators that prepare text corpora for training language models.

Filtering and labelling: ``url_filter``, ``language``, ``toxicity`` and ``licenses``.
Similarity: ``simhash``, ``embedding_dedup`` and ``neighbours``.
Dataset assembly: ``mixing``, ``chat`` and ``packing``.

``queries`` applies each operator to a directory of tables. Nothing else in the library imports this
package, and it is the only one that depends on pyahocorasick, tiktoken and xxhash.
"""
