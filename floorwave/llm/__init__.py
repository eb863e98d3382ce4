"""Text preprocessing for language model training: cleaning, deduplication, scanning, search and batching.

Operators take DataFrames. Documents must have the columns ``doc_id`` (an integer) and ``text``. When an
operator returns its input rows, all other columns pass through, and result columns overwrite input columns
of the same name. Empty input produces an empty result with the usual schema. Texts are processed whole,
regardless of length: a task holds a size-bounded batch of texts, or a single text that exceeds the bound.
"""
