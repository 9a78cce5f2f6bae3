"""Relational building blocks: row rules, joins, deduplication, merges, top-k."""
