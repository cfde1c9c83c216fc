"""Similarity score of name pairs: 0-100 from the longest common subsequence.

score = round(200 * L / (len(a) + len(b))) after both names are lower-cased,
non-word characters turned into spaces and the ends trimmed; L is the length
of their longest common subsequence.  Vectorised over Arrow batches.
"""

from __future__ import annotations

import re

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_WORD = re.compile(r"\W", re.UNICODE)


def prepare(name: str | None) -> str:
    if name is None:
        return ""
    return _NON_WORD.sub(" ", name.lower()).strip()


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length.

    The row of a dynamic programme is one integer: a zero bit marks each letter of
    ``a`` at which the length grows, and one addition per letter of ``b`` moves the
    whole row on.
    """
    places: dict[str, int] = {}
    for i, ch in enumerate(a):
        places[ch] = places.get(ch, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for ch in b:
        hit = row & places.get(ch, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def ratio(a: str | None, b: str | None) -> int:
    pa, pb = prepare(a), prepare(b)
    total = len(pa) + len(pb)
    if total == 0 or not pa or not pb:
        return 0
    return int(round(200.0 * lcs_length(pa, pb) / total))


@F.pandas_udf(T.IntegerType())
def similarity_score(a: pd.Series, b: pd.Series) -> pd.Series:
    """0-100 similarity of each (a, b) pair of a batch of candidate pairs."""
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="int32")
