"""Typed views of raw payloads.

Decoders work row by row and do not deduplicate, so raw text is never shuffled. Callers that need
unique rows deduplicate downstream, on only the typed columns they use.
"""
