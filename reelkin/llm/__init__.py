"""Corpus preprocessing for language model training: filtering, deduplication, audits, mixing and tokenization.

Nothing else in the library depends on this subpackage. It has three kinds of operators:

* Row-level operators (URLs, quality, toxicity, tokenization) return every input row, regardless of its id.
* Cross-row operators use the id as the row key, as defined by :func:`reelkin.llm.corpus.deduplicate_by_key`.
* Corpus-level aggregations (divergence, spelling) count every row and do not require an id.

Operators that return rows pass other columns through, overwriting any that share a name with an output column.
Each task processes about 1 MB of text at a time, or one longer text, and uses 7 to 25 times that size in memory.
"""
