"""State that streaming queries keep per key, so that no micro-batch reads what earlier ones wrote.

The state lives in Spark's state store beside the query's progress.  A batch that is replayed after a failure starts from the
state before it, so it gives the same rows again.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from refinery.runtime import ship_with_tasks

ship_with_tasks(__name__)

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HOUR_MICROS = 3_600_000_000
# Groups of patients and codes that hold their open windows together.
BUCKETS = 64


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query with the state store that keyed state needs; the session's own choice is put back after."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


class FirstRow(StatefulProcessor):
    """Lets the first row of each key through, by ``order`` within a batch, and none after it."""

    def __init__(self, order: list[str], remember_ms: int | None):
        self.order, self.remember_ms = order, remember_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean", self.remember_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows))
        if not self.seen.exists():
            self.seen.update((True,))
            yield batch.sort_values(self.order).head(1)

    def close(self) -> None:
        pass


def first_rows(stream: DataFrame, key: str, order: list[str], remember_days: float | None = None) -> DataFrame:
    """The first row of each ``key``, in the order of ``order`` where a micro-batch has several.

    ``remember_days`` bounds the state: a key that comes again later than that counts as new.  By default keys are
    remembered for good.
    """
    remember = None if remember_days is None else int(remember_days * 86_400_000)
    return stream.groupBy(key).transformWithStateInPandas(FirstRow(order, remember), stream.schema, "Append", "None")


PARTIAL = ["patient_id", "code", "window_us", "rows", "n_values", "sum_value", "min_value", "max_value"]
_PARTIAL_TYPES = ("patient_id string, code string, window_us long, rows long, n_values long, sum_value double, "
                  "min_value double, max_value double")


def combine(partials: pd.DataFrame) -> pd.DataFrame:
    """One partial per patient, code and window."""
    return partials.groupby(PARTIAL[:3], as_index=False).agg(
        rows=("rows", "sum"), n_values=("n_values", "sum"), sum_value=("sum_value", "sum"), min_value=("min_value", "min"),
        max_value=("max_value", "max"))


def _partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partials of the accepted rows, and for each hub partition its latest arrival."""
    clocks: dict[int, int] = {}
    for rows in batches:
        for partition, arrived in rows.groupby("hub_partition")["arrived_us"].max().items():
            clocks[partition] = max(arrived, clocks.get(partition, arrived))
        good = rows[rows["accepted"]]
        value = good["value"].astype("float64")
        yield combine(good[PARTIAL[:3]].assign(rows=1, n_values=value.notna().astype("int64"), sum_value=value.fillna(0.0),
                                               min_value=value, max_value=value))
    yield pd.DataFrame({"hub_partition": list(clocks), "arrived_us": list(clocks.values())}, dtype="int64")


def _texts(rows: pd.DataFrame) -> pd.DataFrame:
    """The texts as plain objects, also where a column of them is empty and pandas takes it for numbers."""
    return rows.assign(**{c: rows[c].astype(object).where(rows[c].notna(), None) for c in ("patient_id", "code")})


class OpenWindows(StatefulProcessor):
    """Holds the windows that can still get rows.  One is final once every hub partition has delivered ``lag_us`` past its
    start; each batch passes the windows that became final, and those still open marked as such."""

    def __init__(self, lag_us: int, hub_partitions: Collection[int]):
        self.lag_us, self.hub_partitions = lag_us, set(hub_partitions)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getListState("held", _PARTIAL_TYPES)
        self.clocks = handle.getListState("clocks", "hub_partition int, arrived_us long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows))
        ticks = batch[batch["hub_partition"].notna()]
        clocks = dict(self.clocks.get()) if self.clocks.exists() else {}
        for partition, arrived in zip(ticks["hub_partition"].astype("int64"), ticks["arrived_us"].astype("int64")):
            clocks[partition] = max(arrived, clocks.get(partition, arrived))
        held = pd.DataFrame(list(self.held.get()) if self.held.exists() else [], columns=PARTIAL)
        new = batch.loc[batch["hub_partition"].isna(), PARTIAL]
        kinds = dict.fromkeys(PARTIAL[2:5], "int64") | dict.fromkeys(PARTIAL[5:], "float64")
        windows = combine(pd.concat([part.astype(kinds) for part in (held, new) if len(part)] or [new.astype(kinds)]))
        known = clocks and clocks.keys() >= self.hub_partitions
        windows["open"] = windows["window_us"] > min(clocks.values()) - self.lag_us if known else True
        left = windows.loc[windows["open"], PARTIAL].astype(object)
        self.clocks.put([(int(p), int(a)) for p, a in clocks.items()] or [(-1, 0)])
        if len(left):
            self.held.put([tuple(r) for r in left.where(left.notna(), None).itertuples(index=False)])
        elif self.held.exists():
            self.held.clear()
        if len(windows):
            yield _texts(windows)

    def close(self) -> None:
        pass


def hourly_windows(rows: DataFrame, late_limit_us: int, hub_partitions: Collection[int]) -> DataFrame:
    """Partials of hourly windows as they become final, and after each micro-batch all that are still ``open``.

    ``rows`` has ``hub_partition``, ``arrived_us``, ``accepted`` and for accepted rows ``patient_id``, ``code``, ``window_us`` and
    ``value``.  Rows are combined before the shuffle, and every group of windows hears of every partition's latest arrival,
    so windows end on time also for patients without new rows.
    """
    parts = rows.mapInPandas(lambda batches: (_texts(p.reindex(columns=[*PARTIAL, "hub_partition", "arrived_us"])) for p in _partials(batches)),
                             f"{_PARTIAL_TYPES}, hub_partition int, arrived_us long")
    own = F.array(F.pmod(F.xxhash64("patient_id", "code"), F.lit(BUCKETS)).cast("int"))
    everywhere = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    dealt = parts.withColumn("bucket", F.explode(F.when(F.col("hub_partition").isNull(), own).otherwise(everywhere)))
    return dealt.groupBy("bucket").transformWithStateInPandas(
        OpenWindows(late_limit_us + HOUR_MICROS, hub_partitions), f"{_PARTIAL_TYPES}, open boolean", "Append", "None")
