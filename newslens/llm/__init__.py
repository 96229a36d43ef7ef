"""Operators that clean, de-duplicate, tokenise, pack and shard text corpora for model training."""
