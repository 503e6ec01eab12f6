"""Row expectations: named predicates with an action, measured before anything is dropped.

``drop`` expectations remove failing rows, ``warn`` expectations only count them.  A NULL predicate is
a failure.  Counting uses ``DataFrame.observe`` (one pass, works on batch and streaming frames) or an
explicit aggregate for a report table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: Column
    action: str = "warn"  # "drop" or "warn"
    description: str = ""

    def holds(self) -> Column:
        """True when the row meets the predicate; NULL counts as not met."""
        return F.coalesce(self.predicate, F.lit(False))


def report(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per expectation: name, action, predicate text, rows passing and rows failing."""
    aggs = []
    for e in expectations:
        aggs += [F.count_if(e.holds()).alias(f"p_{e.name}"), F.count_if(~e.holds()).alias(f"f_{e.name}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(e.name).alias("expectation"), F.lit(e.action).alias("action"),
                 F.lit(e.description).alias("predicate"),
                 F.col(f"p_{e.name}").alias("passed"), F.col(f"f_{e.name}").alias("failed"))
        for e in expectations
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def observed(df: DataFrame, expectations: Sequence[Expectation], name: str) -> tuple[DataFrame, Observation]:
    """Attach pass/fail counters to ``df`` without an extra pass; read them from the Observation after
    an action has run."""
    obs = Observation(name)
    metrics = []
    for e in expectations:
        metrics += [F.count_if(e.holds()).alias(f"{e.name}.passed"), F.count_if(~e.holds()).alias(f"{e.name}.failed")]
    return df.observe(obs, *metrics), obs


def enforce(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Drop rows failing any ``drop`` expectation; ``warn`` expectations keep their rows."""
    out = df
    for e in expectations:
        if e.action == "drop":
            out = out.filter(e.holds())
    return out
