"""Clinical models: decoded events, silver patients and observations, per-patient statistics, gold risk.

All transforms here are narrow (filter + projection) except the per-patient aggregate and its join.
The aggregate is combined map-side before the shuffle, so the patient who is the subject of a large
share of all observations costs one partial row per task, and the join then sees one statistics row
per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery import schemas
from refinery.functions import clinical as fc
from refinery.functions.numbers import reported
from refinery.operators.expectations import Expectation, enforce, report
from refinery.operators.latest import latest_per_key
from refinery.runtime import as_of_date


def decode_messages(messages: DataFrame) -> DataFrame:
    """One envelope row per message: partition, sequence, arrival, and the four envelope fields."""
    return messages.select("hub_partition", "seq_no", "enqueued_at", *fc.envelope_columns("body"))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body is not a UTF-8 JSON object, unchanged, for inspection."""
    text = fc.body_text("body")
    ok = fc.is_json_object(text, fc.parse_envelope(text))
    return messages.filter(~ok).select("hub_partition", "seq_no", "enqueued_at", "body")


def patient_events(events: DataFrame, as_of=None, stamp: Column | None = None) -> DataFrame:
    """Every Patient event flattened to silver columns, before expectations drop anything."""
    stamp = F.current_timestamp() if stamp is None else stamp
    p = F.from_json(F.col("payload"), fc.PATIENT_PAYLOAD)
    name0 = fc.first(p["name"])
    birth = fc.parse_birth_date(p["birthDate"])
    return events.filter(F.col("resourceType") == "Patient").select(
        F.col("resourceId").alias("patient_id"),
        fc.first(name0["given"]).alias("first_name"),
        name0["family"].alias("last_name"),
        fc.mask_last4(fc.first(p["telecom"])["value"]).alias("masked_phone"),
        birth.alias("birth_date"),
        fc.gender_code(p["gender"]).alias("gender"),
        stamp.alias("ingestion_timestamp"),
        F.col("timestamp").alias("event_timestamp"),
        fc.age_years(birth, as_of_date(as_of)).alias("age"),
    )


def patient_expectations() -> list[Expectation]:
    """The silver patient expectations: two drops on identity and time, one warning on age."""
    return [
        Expectation("valid_patient_id", F.col("patient_id").isNotNull(), "drop", "patient_id IS NOT NULL"),
        Expectation("valid_timestamp", F.col("event_timestamp").isNotNull(), "drop",
                    "event_timestamp IS NOT NULL"),
        Expectation("valid_age_range", (F.col("age") >= 0) & (F.col("age") <= 120), "warn",
                    "age >= 0 AND age <= 120"),
    ]


def patient_records(events: DataFrame, as_of=None) -> DataFrame:
    """Silver patient rows: Patient events that pass the drop expectations (one row per event)."""
    return enforce(patient_events(events, as_of), patient_expectations())


def expectation_report(events: DataFrame, as_of=None) -> DataFrame:
    """Pass and fail counts of each patient expectation over all Patient events."""
    return report(patient_events(events, as_of), patient_expectations()).select(
        "expectation", "action", "passed", "failed"
    )


def latest_patients(patients: DataFrame) -> DataFrame:
    """One row per patient: the most recent event; ties by name, contact, birth date, gender."""
    return latest_per_key(
        patients, ["patient_id"], ["event_timestamp"],
        ["first_name", "last_name", "masked_phone", "birth_date", "gender"],
    ).select(*schemas.PATIENT_COLUMNS)


def observation_records(events: DataFrame, keep=()) -> DataFrame:
    """Silver observation rows: one per Observation event, nothing dropped (``keep`` carries extra
    event columns along)."""
    o = F.from_json(F.col("payload"), fc.OBSERVATION_PAYLOAD)
    return events.filter(F.col("resourceType") == "Observation").select(
        F.col("resourceId").alias("observation_id"),
        fc.subject_patient_id(o["subject"]["reference"]).alias("patient_id"),
        fc.first(o["code"]["coding"])["code"].alias("code"),
        o["valueQuantity"]["value"].cast("double").alias("value"),
        F.col("timestamp").alias("timestamp"),
        *keep,
    )


def observation_stats(observations: DataFrame) -> DataFrame:
    """Per patient: mean of non-NULL values over all codes, and the latest observation time."""
    return (
        observations.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(reported(F.avg("value")).alias("avg_observation_value"),
             F.max("timestamp").alias("last_observation_time"))
    )


def patient_risk(patients: DataFrame, stats: DataFrame) -> DataFrame:
    """Gold risk rows: each patient row joined to its statistics (left join), with a tier from age."""
    return patients.join(stats, "patient_id", "left").select(
        "patient_id", "age", "gender", "avg_observation_value", "last_observation_time",
        fc.risk_tier(F.col("age")).alias("risk_stratification"),
    )


def encounter_records(events: DataFrame) -> DataFrame:
    """One row per encounter, from the message that arrived first, so redeliveries add nothing.  Missing or
    unreadable values are NULL; so is the length of an encounter that ends before it starts."""
    first = events.filter((F.col("resourceType") == "Encounter") & F.col("resourceId").isNotNull()).groupBy(
        F.col("resourceId").alias("encounter_id")).agg(F.min_by(
            F.struct("payload"), F.struct("enqueued_at", "hub_partition", "seq_no")).alias("m"))
    e = F.from_json("m.payload", fc.ENCOUNTER_PAYLOAD)
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 3.6e9
    return first.select("encounter_id", e.alias("e")).select(
        "encounter_id", fc.subject_patient_id(F.col("e.subject.reference")).alias("patient_id"),
        F.col("e.status").alias("status"), F.col("e.class").alias("care_class"),
        fc.parse_iso_instant(F.col("e.period.start")).alias("started_at"),
        fc.parse_iso_instant(F.col("e.period.end")).alias("ended_at"),
    ).withColumn("length_hours", F.when(hours >= 0, hours))
