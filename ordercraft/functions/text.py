"""Text comparison and tokenization.

The shop compares names and statuses ignoring case, accents and trailing
spaces.  Spark's ``UNICODE_CI_AI_RTRIM`` collation implements exactly that, so
equality tests use it directly.  Grouping on a collated key plans as a sort
aggregate, so jobs first aggregate on the raw (binary) value and merge
spellings afterwards over the much smaller set of distinct spellings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLLATION = "UNICODE_CI_AI_RTRIM"

COMPLETED = "completed"


def collated(col) -> Column:
    """The column under the shop collation (case, accent, trailing-space blind)."""
    return F.collate(F.col(col) if isinstance(col, str) else col, COLLATION)


def is_completed(status="status") -> Column:
    """True when the status equals 'completed' under the shop collation.

    'COMPLETED' and 'completed ' match; ' completed', 'complete' and NULL do not.
    """
    return F.coalesce(collated(status) == F.lit(COMPLETED), F.lit(False))


def strip_accents_udf(col) -> Column:
    """Remove combining accents (NFD, drop marks, NFC).

    A Pandas UDF, so it is applied only to sets of distinct spellings.  The
    function is built here so that it is shipped to workers by value.
    """
    def strip(text):
        decomposed = unicodedata.normalize("NFD", text)
        kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return unicodedata.normalize("NFC", kept)

    def strip_series(values: pd.Series) -> pd.Series:
        return values.map(strip, na_action="ignore")

    return F.pandas_udf(strip_series, T.StringType())(col)


def status_key_of(col) -> Column:
    """Status with trailing spaces removed, lower-cased and accents removed.

    Meant for already-aggregated distinct spellings, never for raw rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return strip_accents_udf(F.lower(F.rtrim(c)))


# Search tokens: maximal runs of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
MIN_TOKEN, MAX_TOKEN = 3, 84

# Words left out of the search index (the host's default full-text stop list).
STOP_WORDS = (
    "about", "are", "com", "for", "from", "how", "that", "the", "this", "was",
    "what", "when", "where", "who", "will", "with", "und", "www",
)


def is_index_token(term) -> Column:
    """True for a lower-cased run that the index keeps (length 3-84, not a stop word)."""
    t = F.col(term) if isinstance(term, str) else term
    return ((F.char_length(t) >= MIN_TOKEN) & (F.char_length(t) <= MAX_TOKEN)
            & ~t.isin(*STOP_WORDS))


def token_rows(df, id_col: str, text_col: str, term: str = "term"):
    """One (id, term) row per index token occurrence of ``text_col``.

    Runs are exploded first and filtered as rows, so lower-casing and the
    token rules are plain expressions inside whole-stage code generation.
    NULL texts yield no rows.
    """
    runs = df.select(id_col, F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0))
                     .alias("_run"))
    return runs.select(id_col, F.lower("_run").alias(term)).filter(is_index_token(term))
