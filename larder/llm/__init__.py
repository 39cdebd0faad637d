"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and shard.

Every operator selects only the columns it needs and returns ``doc_id`` plus its output columns, so
other input columns never collide with its results. See ``corpus`` for null and duplicate handling.
"""
