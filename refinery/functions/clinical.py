"""Column expressions of the clinical models: envelope decoding, patient fields, masking, age and risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.timeconv import parse_iso_instant

_CORRUPT = "_corrupt_record"
# The message envelope; every field is read as text and typed afterwards.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("resourceId", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}

# Fields of a Patient resource used by the silver patient table.
PATIENT_PAYLOAD = T.StructType([
    T.StructField("name", T.ArrayType(T.StructType([
        T.StructField("use", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("given", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("telecom", T.ArrayType(T.StructType([
        T.StructField("system", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("gender", T.StringType()),
    T.StructField("birthDate", T.StringType()),
])

# Fields of an Observation resource used by the silver observation table.
OBSERVATION_PAYLOAD = T.StructType([
    T.StructField("code", T.StructType([
        T.StructField("coding", T.ArrayType(T.StructType([
            T.StructField("system", T.StringType()),
            T.StructField("code", T.StringType()),
        ]))),
    ])),
    T.StructField("subject", T.StructType([T.StructField("reference", T.StringType())])),
    T.StructField("valueQuantity", T.StructType([T.StructField("value", T.DoubleType())])),
])

# Fields of an Encounter resource used by the silver encounter table.
ENCOUNTER_PAYLOAD = ("subject struct<reference: string>, status string, class string, "
                     "period struct<start: string, end: string>")


def body_text(body) -> Column:
    """The message body as text (bytes reinterpreted as UTF-8)."""
    return F.col(body).cast("string") if isinstance(body, str) else body.cast("string")


def parse_envelope(text: Column) -> Column:
    """The envelope struct of a body's text; fields are NULL for text that is no JSON object."""
    return F.from_json(text, ENVELOPE_SCHEMA, _JSON_OPTIONS)


def is_json_object(text: Column, envelope: Column) -> Column:
    """True when the body is valid UTF-8 holding one JSON object."""
    return (
        F.coalesce(F.is_valid_utf8(text), F.lit(False))
        & envelope.isNotNull()
        & envelope[_CORRUPT].isNull()
        & _braced(text)
    )


def _braced(text: Column) -> Column:
    """True when nothing but white space stands around one pair of braces; the JSON parser alone ignores
    what follows an object."""
    return text.rlike(r"(?s)^\s*\{.*\}\s*$")


def envelope_columns(body: str = "body") -> list[Column]:
    """resourceType, resourceId, timestamp and payload of a body; all NULL for a malformed body.

    A body that is not one JSON object parses as a corrupt record, whose fields are all NULL, so each
    field needs only the one parse (cheap to repeat where the optimizer copies it into a filter).
    """
    text = body_text(body)
    env = parse_envelope(text)

    def field(name: str) -> Column:
        return F.when(F.is_valid_utf8(text) & _braced(text), env[name])

    return [
        field("resourceType").alias("resourceType"),
        field("resourceId").alias("resourceId"),
        parse_iso_instant(field("timestamp")).alias("timestamp"),
        field("payload").alias("payload"),
    ]


def first(arr: Column) -> Column:
    """First element of an array; NULL for a NULL or empty array."""
    return F.try_element_at(arr, F.lit(1))


def mask_last4(value: Column) -> Column:
    """Replace the last four characters with ``****``; shorter values are unchanged.

    Weak masking: the rest of the contact stays readable.  It is not de-identification.
    """
    n = F.length(value)
    return F.when(n >= 4, F.concat(F.left(value, n - 4), F.lit("****"))).otherwise(value)


def parse_birth_date(text: Column) -> Column:
    """A birth date from ``yyyy-MM-dd``, ``yyyy-MM`` (the 1st) or ``yyyy`` (1 January); else NULL."""
    return (
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))
        .when(text.rlike(r"^\d{4}$"), F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd"))
    )


def gender_code(text: Column) -> Column:
    """``M`` for exactly ``male``, ``F`` for exactly ``female``, otherwise ``U``."""
    return F.when(text == "male", "M").when(text == "female", "F").otherwise("U")


def age_years(birth_date: Column, as_of_date) -> Column:
    """Days from birth to the run date divided by 365, unrounded; NULL without a birth date."""
    return F.datediff(F.lit(as_of_date), birth_date).cast("double") / F.lit(365.0)


def risk_tier(age: Column) -> Column:
    """``high_risk`` above 65, ``medium_risk`` above 45, otherwise (NULL or negative too) ``low_risk``."""
    return F.when(age > 65, "high_risk").when(age > 45, "medium_risk").otherwise("low_risk")


def subject_patient_id(reference: Column) -> Column:
    """Patient id of an observation subject: the reference without a leading ``Patient/``."""
    return F.regexp_replace(reference, r"^Patient/", "")
