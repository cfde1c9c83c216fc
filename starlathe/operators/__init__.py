"""Relational building blocks shared by the jobs: per-key selection,
ranking, numbering, bands, joins with checked broadcasts and quality checks."""
