"""Relational building blocks: parsers with per-line status, keyed cells,
consumer offsets, global ranking, ordered folds and as-of lookups."""
