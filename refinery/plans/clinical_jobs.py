"""Clinical and search jobs over a folder of raw tables (``hub_messages``, ``note_vectors``,
``search_requests``).  Each job writes the tables its step owns into a run workspace and returns a
DataFrame of the result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import schemas
from refinery.functions.numbers import reported
from refinery.functions.timeconv import utc_date
from refinery.operators import sequence
from refinery.operators.expectations import enforce, observed
from refinery.operators.latest import latest_per_key
from refinery.plans import clinical, document_index, retrieval, search
from refinery.runtime import as_of_datetime, new_workspace, table_path
from refinery.sources import tables
from refinery.sources.layers import write_table

HOUR_MICROS = 3_600_000_000


def _ws(spark: SparkSession, workspace: str | None, name: str = "clinical") -> str:
    return workspace or new_workspace(spark, name)


def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every hub message decoded into the envelope (repeats and redeliveries kept)."""
    return clinical.decode_messages(tables.hub_messages(spark, folder))


def bronze_table(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write the decoded events once (the bronze events table) and return them read back.

    Jobs that need patients and observations read this table: each message is decoded once, and a
    filter on the resource type is pushed into the Parquet scan instead of re-parsing JSON.
    """
    ws = _ws(spark, workspace)
    return write_table(decoded_events(spark, folder), table_path(ws, "bronze_clinical_events"))


def quarantine(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write the messages that are not JSON objects to a quarantine table and return it."""
    ws = _ws(spark, workspace)
    bad = clinical.malformed_messages(tables.hub_messages(spark, folder))
    return write_table(bad, table_path(ws, "quarantined_messages"))


def patient_table(spark: SparkSession, folder: str, as_of=None, workspace: str | None = None,
                  metrics: dict | None = None, events: DataFrame | None = None) -> DataFrame:
    """Write silver patients: expectations counted on every Patient event in the same pass that drops
    the failing ones; the counts land in ``metrics`` when a dict is given."""
    ws = _ws(spark, workspace)
    events = clinical.patient_events(decoded_events(spark, folder) if events is None else events, as_of)
    exps = clinical.patient_expectations()
    watched, obs = observed(events, exps, "patient_expectations")
    out = write_table(enforce(watched, exps), table_path(ws, "silver_patient_data"))
    if metrics is not None:
        metrics.update(obs.get)
    return out


def expectation_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return clinical.expectation_report(decoded_events(spark, folder), as_of)


def patients_latest(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return clinical.latest_patients(clinical.patient_records(decoded_events(spark, folder), as_of))


def observation_table(spark: SparkSession, folder: str, workspace: str | None = None,
                      events: DataFrame | None = None) -> DataFrame:
    """Write silver observations and return them read back."""
    ws = _ws(spark, workspace)
    events = decoded_events(spark, folder) if events is None else events
    return write_table(clinical.observation_records(events), table_path(ws, "silver_observations"))


def observation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.observation_stats(clinical.observation_records(decoded_events(spark, folder)))


def risk_table(spark: SparkSession, folder: str, as_of=None, workspace: str | None = None) -> DataFrame:
    """Write silver patients and observations, then the gold risk table over them."""
    ws = _ws(spark, workspace)
    events = bronze_table(spark, folder, ws)
    patients = patient_table(spark, folder, as_of, ws, events=events)
    obs = observation_table(spark, folder, ws, events=events)
    return write_table(clinical.patient_risk(patients, clinical.observation_stats(obs)),
                       table_path(ws, "gold_patient_risk_metrics"))


def latest_risk(spark: SparkSession, folder: str, as_of=None, workspace: str | None = None) -> DataFrame:
    """The gold risk row of each patient's latest event (over the bronze table)."""
    return risk_of(bronze_table(spark, folder, workspace), as_of)


def risk_of(events: DataFrame, as_of=None) -> DataFrame:
    """The gold risk row of each patient's latest event among ``events``."""
    latest = clinical.latest_patients(clinical.patient_records(events, as_of))
    return clinical.patient_risk(latest, clinical.observation_stats(clinical.observation_records(events)))


def document_frame(spark: SparkSession, folder: str, as_of=None, workspace: str | None = None) -> DataFrame:
    """Documents from the gold risk rows of each patient's latest event."""
    return search.documents(latest_risk(spark, folder, as_of, workspace))


def partial_documents(spark: SparkSession, folder: str, absent: Sequence[str] = (
        "risk_stratification", "avg_observation_value", "gender", "last_observation_time")) -> DataFrame:
    """Documents from gold risk rows that lack the ``absent`` columns."""
    return search.documents(latest_risk(spark, folder).drop(*absent))


def encounter_table(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write silver encounters and return them read back."""
    ws = _ws(spark, workspace)
    return write_table(clinical.encounter_records(decoded_events(spark, folder)), table_path(ws, "silver_encounters"))


def documents_table(spark: SparkSession, folder: str, as_of=None, workspace: str | None = None) -> DataFrame:
    ws = _ws(spark, workspace, "search")
    return write_table(document_frame(spark, folder, as_of, ws), table_path(ws, "clinical_documents"))


def postings(spark: SparkSession, folder: str) -> DataFrame:
    return search.postings(document_frame(spark, folder))


def facets(spark: SparkSession, folder: str) -> DataFrame:
    return search.facets(document_frame(spark, folder))


def request_facets(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Facet counts of every search request, under its own filters."""
    return search.request_facets(tables.search_requests(spark, folder), documents_table(spark, folder, workspace=workspace))


def keyword_search(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    docs = documents_table(spark, folder, workspace=workspace)
    return search.keyword_search(tables.search_requests(spark, folder), docs, search.postings(docs))


def filter_sort(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    docs = documents_table(spark, folder, workspace=workspace)
    return search.filter_sort(tables.search_requests(spark, folder), docs)


def vector_search(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    docs = documents_table(spark, folder, workspace=workspace)
    return search.vector_search(tables.search_requests(spark, folder), docs, tables.note_vectors(spark, folder))


def assistant_retrieval(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """The documents that answer each request best by words and vector together, as context for an assistant."""
    docs = documents_table(spark, folder, workspace=workspace)
    return retrieval.retrieve(tables.search_requests(spark, folder), docs, search.postings(docs), tables.note_vectors(spark, folder))


def vector_search_approx(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    docs = documents_table(spark, folder, workspace=workspace)
    return search.vector_search_approx(
        tables.search_requests(spark, folder), docs, tables.note_vectors(spark, folder)
    )


def index_upsert(new_docs: DataFrame, index_root: str, existing_version: str | None = None,
                 sender=None, batch_size: int = 1000) -> tuple[str, DataFrame]:
    """Upsert documents into the index kept under ``index_root`` (see :mod:`refinery.plans.document_index`) and return
    the new version with its documents.
    With ``sender``, the new documents are also sent to an outside search service from the executors,
    at most ``batch_size`` per request."""
    version = document_index.upsert(new_docs, index_root, existing_version)
    if sender is not None:
        from refinery.sources.outbound import send_in_batches

        send_in_batches(new_docs.select(*schemas.DOCUMENT_COLUMNS), sender, batch_size)
    return version, document_index.documents(new_docs.sparkSession, f"{index_root}/{version}")


def document_index_upsert(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Index the documents twice (the second run replaces by id) and return the index read back."""
    ws = _ws(spark, workspace, "search")
    docs = documents_table(spark, folder, workspace=ws)
    root = table_path(ws, "document_index")
    v1, _ = index_upsert(docs, root)
    _, out = index_upsert(docs, root, v1)
    return out


# Arrival times up to which the first versions of the audited index hold messages; the last version holds all.
VERSION_CUTOFFS = tuple(_dt.datetime(*month, 1, tzinfo=_dt.timezone.utc) for month in ((2023, 12), (2024, 1), (2024, 2)))


def index_versions(spark: SparkSession, folder: str, cutoffs: Sequence[_dt.datetime] = VERSION_CUTOFFS, as_of=None,
                   workspace: str | None = None) -> DataFrame:
    """Index the documents as they stood at each cutoff and as they stand now, and list per version its number
    of documents and the ids added or replaced.  A version without changes has one row with a NULL id."""
    ws = _ws(spark, workspace, "search")
    events = bronze_table(spark, folder, ws)
    root, version, parts = table_path(ws, "document_index"), None, []
    for number, cutoff in enumerate([*cutoffs, None], 1):
        known = events if cutoff is None else events.filter(F.col("enqueued_at") < F.lit(cutoff))
        docs = write_table(search.documents(risk_of(known, as_of)), table_path(ws, f"documents_{number}"))
        version = document_index.upsert(docs, root, version)
        changes = document_index.changes(spark, f"{root}/{version}")
        indexed = sum(count for _, count in document_index.segments(spark, f"{root}/{version}"))
        if changes.isEmpty():
            changes = spark.createDataFrame([(None, None)], "id string, change string")
        parts.append(changes.select(F.lit(number).cast("bigint").alias("version"),
                                    F.lit(indexed).cast("bigint").alias("documents"), "id", "change"))
    return reduce(DataFrame.unionByName, parts)


# --- stream monitoring and clinical analytics -----------------------------------------------------


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct body: the first arrival (earliest enqueue, then partition, then sequence)."""
    msgs = tables.hub_messages(spark, folder)
    first = msgs.groupBy("body").agg(F.min(F.struct("enqueued_at", "hub_partition", "seq_no")).alias("m"))
    return first.select("m.hub_partition", "m.seq_no", "m.enqueued_at", "body")


def message_lateness(spark: SparkSession, folder: str, late_limit_hours: float = 2.0) -> DataFrame:
    """Per hub partition and arrival day: messages, timed messages, late ones and the worst lateness."""
    ev = decoded_events(spark, folder)
    late_us = F.unix_micros("enqueued_at") - F.unix_micros("timestamp")
    limit = int(late_limit_hours * HOUR_MICROS)
    return ev.groupBy("hub_partition", utc_date("enqueued_at").alias("enqueued_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("timestamp").alias("timed_messages"),
        F.count_if(late_us > limit).alias("late_messages"),
        F.floor(F.max(late_us) / 1_000_000).cast("bigint").alias("max_lateness_seconds"),
    )


PATIENT_ID_PATTERN = r"^P\d{10}$"
KNOWN_RESOURCES = ("Patient", "Observation", "Encounter", "Condition")


def fhir_validation(spark: SparkSession, folder: str, as_of=None, id_pattern: str = PATIENT_ID_PATTERN
                    ) -> DataFrame:
    """Checked and failed event counts per validation rule over the bronze events table."""
    ev = bronze_table(spark, folder)
    run = as_of_datetime(as_of)
    hi, lo = run + _dt.timedelta(days=1), _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)
    pat = clinical.patient_events(ev.filter(F.col("resourceType") == "Patient"), as_of)
    obs = clinical.observation_records(ev)
    rt, ts = F.col("resourceType"), F.col("timestamp")

    def rule(name, checked, ok):
        return (name, checked, F.coalesce(ok, F.lit(False)))

    def counts(df, rules):
        aggs = []
        for name, checked, ok in rules:
            aggs += [F.count_if(checked).alias(f"c_{name}"), F.count_if(checked & ~ok).alias(f"f_{name}")]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(n).alias("rule"), F.col(f"c_{n}").alias("checked"), F.col(f"f_{n}").alias("failed"))
                for n, _, _ in rules]
        return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    envelope = counts(ev, [
        rule("known_resource_type", F.lit(True), rt.isin(*KNOWN_RESOURCES)),
        rule("patient_id_format", F.coalesce(rt == "Patient", F.lit(False)), F.col("resourceId").rlike(id_pattern)),
        rule("timestamp_in_range", F.lit(True), (ts >= F.lit(lo)) & (ts <= F.lit(hi))),
    ])
    patients = counts(pat, [
        rule("birth_date_valid", F.lit(True),
             F.col("birth_date").isNotNull() & (F.col("birth_date") <= F.lit(run.date()))),
    ])
    observations = counts(obs, [
        rule("observation_has_subject", F.lit(True), F.col("patient_id").isNotNull()),
        rule("observation_has_value", F.lit(True), F.col("value").isNotNull()),
    ])
    return envelope.unionByName(patients).unionByName(observations)


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver observations, decoded once and written, so the analytics below filter stored columns
    instead of re-parsing message JSON inside every pushed-down predicate."""
    return observation_table(spark, folder)


def episodes(spark: SparkSession, folder: str, gap_hours: float = 24.0, target_rows: int = 50_000) -> DataFrame:
    """Care episodes per patient: runs of observations with no gap longer than ``gap_hours``."""
    obs = _observations(spark, folder).filter(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull())
    sess = sequence.gap_sessions(obs.select("patient_id", "timestamp"), "patient_id", "timestamp",
                                 int(gap_hours * HOUR_MICROS), target_rows=target_rows)
    return sess.groupBy("patient_id", F.col("session_number").alias("episode_number")).agg(
        F.min("timestamp").alias("episode_start"),
        F.max("timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("observations"),
    )


def observation_anomalies(spark: SparkSession, folder: str, window: int = 20, threshold: float = 3.0,
                          target_rows: int = 50_000) -> DataFrame:
    """Observations more than ``threshold`` trailing deviations from the mean of the patient's previous
    ``window`` values of the same code (one row per observation id)."""
    obs = _observations(spark, folder).dropna(subset=schemas.OBSERVATION_COLUMNS)
    one = latest_per_key(obs, ["observation_id"], ["timestamp"])
    stats = sequence.trailing_stats(one, ["patient_id", "code"], "timestamp", "observation_id", "value", window,
                                    target_rows=target_rows)
    z = (F.col("value") - F.col("trailing_mean")) / F.col("trailing_std")
    return (
        stats.filter((F.col("_n") >= window) & (F.col("trailing_std") > 0))
        .withColumn("z_score", z)
        .filter(F.abs(F.col("z_score")) > threshold)
        .select("observation_id", "patient_id", "code", "timestamp", "value",
                *[reported(F.col(c)).alias(c) for c in ("trailing_mean", "trailing_std", "z_score")])
    )


def daily_active_patients(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct patients with observations per UTC day (HyperLogLog++, mergeable partials)."""
    obs = _observations(spark, folder).filter(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull())
    return obs.groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.approx_count_distinct("patient_id", rsd).alias("active_patients")
    )


def value_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per observation code."""
    obs = _observations(spark, folder).filter(F.col("code").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return obs.groupBy("code").agg(F.count(F.lit(1)).alias("observations"), q.alias("q")).select(
        "code", "observations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def observation_code_daily(spark: SparkSession, folder: str, limits: dict | None = None) -> DataFrame:
    """Feed monitor per observation code and UTC day: observations, rows without a value, values below
    and above the critical limits, and the value range and mean."""
    from refinery.streaming.clinical import CRITICAL_LIMITS

    lim = limits or CRITICAL_LIMITS
    obs = _observations(spark, folder).filter(F.col("code").isNotNull() & F.col("timestamp").isNotNull())
    low = F.lit(None).cast("double")
    high = F.lit(None).cast("double")
    for code, (lo, hi) in lim.items():
        low = F.when(F.col("code") == code, F.lit(lo).cast("double")).otherwise(low)
        high = F.when(F.col("code") == code, F.lit(hi).cast("double")).otherwise(high)
    v = F.col("value")
    return obs.groupBy("code", utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(v.isNull()).alias("missing_values"),
        F.count_if(v < low).alias("below_limit"),
        F.count_if(v > high).alias("above_limit"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        reported(F.avg(v)).alias("avg_value"),
    )
