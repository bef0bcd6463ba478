"""Reusable DataFrame operators: spellings, ranking, sequences, integrity rules,
sketches and snapshot-style mutations."""
