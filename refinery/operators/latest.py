"""Keep one row per key: the greatest by an ordering over the row's columns.

Written as ``max(struct(order..., rest...))`` grouped by the key rather than ``row_number() = 1`` over a
window.  The aggregate is combined map-side before the shuffle, so a key with millions of copies (a
replayed fetch, a redelivery storm) costs one partial row per task instead of one oversized sort, and
ties are broken deterministically by the remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest on ``order``, then on ``tie_break`` (default: every other
    column in the frame's order), each compared descending with NULL lowest.

    Output columns keep the input order.
    """
    keys, order = list(keys), list(order)
    used = set(keys) | set(order)
    rest = [c for c in df.columns if c not in used] if tie_break is None else list(tie_break)
    carried = [c for c in df.columns if c not in set(keys) | set(order) | set(rest)]
    fields = order + rest + carried
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias(_PICK))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_PICK}.{c}").alias(c) for c in df.columns])
