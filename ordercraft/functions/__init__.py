"""Column expressions shared by the jobs (all JVM-side built-ins)."""
from .money import mean_half_up, line_amount
from .text import (COLLATION, collated, is_completed, is_index_token, status_key_of,
                   strip_accents_udf, token_rows, STOP_WORDS, TOKEN_PATTERN)

__all__ = [
    "COLLATION", "collated", "is_completed", "is_index_token", "status_key_of",
    "strip_accents_udf", "token_rows", "STOP_WORDS", "TOKEN_PATTERN", "mean_half_up", "line_amount",
    
]
