"""Operators that prepare text for training language models: tokens, packing, filters, near copies, shards, search."""
