"""Corpus preparation for language-model training data: cleaning, deduplication, mixing, packing and sharding.

Every operator takes a DataFrame with at least `doc_id` and `text`, selects only the columns it names (so
extra columns never clash with its own) and treats a null text as an empty one. `jobs` holds runnable jobs
over a folder of tables.
"""
