"""Reference SQL (DuckDB dialect) stating what the clinical and search queries return, used by the tests
to check the Spark jobs.  Raw tables are expected as views named after them (``hub_messages``,
``note_vectors``, ``search_requests``).  The run date is 2024-02-01.
"""

# Envelope of every message: NULL fields unless the body is a UTF-8 JSON object; ISO 8601 event time.
_DECODED = r"""
raw AS (
  SELECT hub_partition, seq_no, enqueued_at, body, try(decode(body)) AS txt FROM hub_messages
),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS env
  FROM raw
),
decoded AS (
  SELECT hub_partition, seq_no, enqueued_at,
    json_extract_string(env, '$.resourceType') AS resourceType,
    json_extract_string(env, '$.resourceId') AS resourceId,
    CASE WHEN regexp_full_match(json_extract_string(env, '$.timestamp'),
              '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(env, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$')
                            THEN json_extract_string(env, '$.timestamp')
                            ELSE json_extract_string(env, '$.timestamp') || 'Z' END AS TIMESTAMPTZ) END
      AS "timestamp",
    json_extract_string(env, '$.payload') AS payload
  FROM j
)"""

CLINICAL_MESSAGE_DECODE_SQL = f"WITH {_DECODED} SELECT * FROM decoded"

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""WITH {_DECODED}
SELECT hub_partition, seq_no, enqueued_at, body FROM j WHERE env IS NULL"""

_PATIENT_EVENTS = _DECODED + r""",
pe AS (
  SELECT resourceId, "timestamp", CAST(payload AS JSON) AS p FROM decoded
  WHERE resourceType = 'Patient' AND json_valid(payload)
  UNION ALL
  SELECT resourceId, "timestamp", NULL FROM decoded
  WHERE resourceType = 'Patient' AND (payload IS NULL OR NOT json_valid(payload))
),
pf AS (
  SELECT resourceId AS patient_id,
    json_extract_string(p, '$.name[0].given[0]') AS first_name,
    json_extract_string(p, '$.name[0].family') AS last_name,
    json_extract_string(p, '$.telecom[0].value') AS phone,
    json_extract_string(p, '$.birthDate') AS bd,
    json_extract_string(p, '$.gender') AS g,
    "timestamp" AS event_timestamp
  FROM pe
),
patient_events AS (
  SELECT patient_id, first_name, last_name,
    CASE WHEN length(phone) >= 4 THEN left(phone, length(phone) - 4) || '****' ELSE phone END AS masked_phone,
    birth_date,
    CASE WHEN g = 'male' THEN 'M' WHEN g = 'female' THEN 'F' ELSE 'U' END AS gender,
    current_timestamp AS ingestion_timestamp,
    event_timestamp,
    CAST(date_diff('day', birth_date, DATE '2024-02-01') AS DOUBLE) / 365 AS age
  FROM (SELECT *,
      CASE WHEN regexp_full_match(bd, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(bd, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(bd, '\d{4}-\d{2}') THEN CAST(try_strptime(bd || '-01', '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(bd, '\d{4}') THEN CAST(try_strptime(bd || '-01-01', '%Y-%m-%d') AS DATE)
      END AS birth_date FROM pf)
),
patients AS (
  SELECT * FROM patient_events WHERE patient_id IS NOT NULL AND event_timestamp IS NOT NULL
)"""

PATIENT_RECORDS_SQL = f"""WITH {_PATIENT_EVENTS}
SELECT patient_id, first_name, last_name, masked_phone, birth_date, gender, ingestion_timestamp,
  event_timestamp, age FROM patients"""

PATIENT_EXPECTATION_REPORT_SQL = f"""WITH {_PATIENT_EVENTS}
SELECT 'valid_patient_id' AS expectation, 'drop' AS action,
  CAST(count(*) FILTER (WHERE patient_id IS NOT NULL) AS BIGINT) AS passed,
  CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS failed FROM patient_events
UNION ALL
SELECT 'valid_timestamp', 'drop',
  count(*) FILTER (WHERE event_timestamp IS NOT NULL), count(*) FILTER (WHERE event_timestamp IS NULL)
FROM patient_events
UNION ALL
SELECT 'valid_age_range', 'warn',
  count(*) FILTER (WHERE coalesce(age >= 0 AND age <= 120, false)),
  count(*) FILTER (WHERE NOT coalesce(age >= 0 AND age <= 120, false))
FROM patient_events"""

_LATEST_PATIENTS = _PATIENT_EVENTS + """,
latest_patients AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, masked_phone DESC NULLS LAST,
      birth_date DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM patients) WHERE rn = 1
)"""

PATIENT_LATEST_SQL = f"WITH {_LATEST_PATIENTS} SELECT * FROM latest_patients"

_OBSERVATIONS = """,
oe AS (
  SELECT resourceId, "timestamp", CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS o
  FROM decoded WHERE resourceType = 'Observation'
),
observations AS (
  SELECT resourceId AS observation_id,
    regexp_replace(json_extract_string(o, '$.subject.reference'), '^Patient/', '') AS patient_id,
    json_extract_string(o, '$.code.coding[0].code') AS code,
    CASE WHEN json_type(o, '$.valueQuantity.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(o, '$.valueQuantity.value') AS DOUBLE) END AS value,
    "timestamp"
  FROM oe
),
stats AS (
  SELECT patient_id, round(avg(value), 6) AS avg_observation_value, max("timestamp") AS last_observation_time
  FROM observations WHERE patient_id IS NOT NULL GROUP BY patient_id
)"""

OBSERVATION_RECORDS_SQL = f"WITH {_DECODED}{_OBSERVATIONS} SELECT * FROM observations"

PATIENT_OBSERVATION_STATS_SQL = f"WITH {_DECODED}{_OBSERVATIONS} SELECT * FROM stats"

PATIENT_RISK_SQL = f"""WITH {_PATIENT_EVENTS}{_OBSERVATIONS}
SELECT p.patient_id, p.age, p.gender, s.avg_observation_value, s.last_observation_time,
  CASE WHEN p.age > 65 THEN 'high_risk' WHEN p.age > 45 THEN 'medium_risk' ELSE 'low_risk' END
    AS risk_stratification
FROM patients p LEFT JOIN stats s USING (patient_id)"""

_DOCUMENTS = f"""{_LATEST_PATIENTS}{_OBSERVATIONS},
risk AS (
  SELECT p.patient_id, p.age, p.gender, s.avg_observation_value, s.last_observation_time,
    CASE WHEN p.age > 65 THEN 'high_risk' WHEN p.age > 45 THEN 'medium_risk' ELSE 'low_risk' END
      AS risk_stratification
  FROM latest_patients p LEFT JOIN stats s USING (patient_id)
),
documents AS (
  SELECT 'note_' || patient_id AS id,
    'Patient ' || patient_id || ': Risk level ' || risk_stratification || '. Average observation value: '
      || coalesce(CAST(CAST(avg_observation_value AS DECIMAL(38, 6)) AS VARCHAR), 'N/A')
      || '. Age: ' || coalesce(CAST(CAST(age AS DECIMAL(38, 6)) AS VARCHAR), 'N/A')
      || ', Gender: ' || gender AS content,
    patient_id, 'clinical_summary' AS document_type, risk_stratification AS clinical_category,
    last_observation_time AS "timestamp", 'gold_patient_risk_metrics' AS source_table
  FROM risk
)"""

CLINICAL_DOCUMENTS_SQL = f"WITH {_DOCUMENTS} SELECT * FROM documents"

DOCUMENT_INDEX_UPSERT_SQL = CLINICAL_DOCUMENTS_SQL

_POSTINGS = _DOCUMENTS + r""",
toks AS (
  SELECT id, regexp_extract_all(lower(content), '[\p{L}\p{N}]+') AS t FROM documents
),
postings AS (
  SELECT term, id, CAST(count(*) AS BIGINT) AS tf, any_value(dl) AS doc_length
  FROM (SELECT id, unnest(t) AS term, CAST(len(t) AS BIGINT) AS dl FROM toks)
  GROUP BY term, id
)"""

DOCUMENT_POSTINGS_SQL = f"WITH {_POSTINGS} SELECT term, id, tf, doc_length FROM postings"

DOCUMENT_FACETS_SQL = f"""WITH {_DOCUMENTS}
SELECT 'document_type' AS facet, document_type AS value, CAST(count(*) AS BIGINT) AS documents
FROM documents GROUP BY document_type
UNION ALL
SELECT 'clinical_category', clinical_category, count(*) FROM documents GROUP BY clinical_category"""

_FILTERED = """
  (r.filter_category IS NULL OR d.clinical_category = r.filter_category)
  AND (r.filter_patient_id IS NULL OR d.patient_id = r.filter_patient_id)
  AND (r.time_from IS NULL OR d."timestamp" >= r.time_from)
  AND (r.time_to IS NULL OR d."timestamp" <= r.time_to)"""

REQUEST_FACETS_SQL = f"""WITH {_DOCUMENTS},
cands AS (SELECT r.request_id, d.document_type, d.clinical_category FROM search_requests r JOIN documents d ON {_FILTERED})
SELECT request_id, 'document_type' AS facet, document_type AS value, count(*) AS documents FROM cands GROUP BY ALL
UNION ALL
SELECT request_id, 'clinical_category', clinical_category, count(*) FROM cands GROUP BY ALL"""

KEYWORD_SEARCH_SQL = f"""WITH {_POSTINGS},
idx AS (SELECT count(DISTINCT id) AS n, avg(dl) AS avgdl FROM (SELECT id, any_value(doc_length) AS dl
        FROM postings GROUP BY id)),
dfs AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
qterms AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), '[\\p{{L}}\\p{{N}}]+')) AS term
           FROM search_requests),
scored AS (
  SELECT q.request_id, p.id,
    sum(ln(1 + (idx.n - dfs.df + 0.5) / (dfs.df + 0.5)) * p.tf * 2.2
        / (p.tf + 1.2 * (0.25 + 0.75 * p.doc_length / idx.avgdl))) AS score
  FROM qterms q JOIN postings p USING (term) JOIN dfs USING (term), idx
  GROUP BY q.request_id, p.id
),
cands AS (
  SELECT s.request_id, s.id, s.score, coalesce(r.k, 10) AS k
  FROM scored s JOIN documents d ON d.id = s.id JOIN search_requests r ON r.request_id = s.request_id
  WHERE {_FILTERED}
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id) AS rank FROM cands)
WHERE rank <= k"""

DOCUMENT_FILTER_SORT_SQL = f"""WITH {_DOCUMENTS}
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, "timestamp" FROM (
  SELECT r.request_id, d.id, d."timestamp", coalesce(r.k, 10) AS k,
    row_number() OVER (PARTITION BY r.request_id ORDER BY d."timestamp" DESC NULLS LAST, d.id) AS rank
  FROM search_requests r JOIN documents d ON {_FILTERED})
WHERE rank <= k"""

_VECTORS = """,
valid_vectors AS (
  SELECT * FROM note_vectors
  WHERE len(embedding) = 32 AND list_count(embedding) = 32
    AND NOT list_bool_or(list_transform(embedding, lambda x: CAST(x AS VARCHAR) IN ('nan', '-nan')))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
doc_vectors AS (
  SELECT patient_id, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY embedded_at DESC, model_version DESC) AS rn
    FROM valid_vectors) WHERE rn = 1
),
vreqs AS (
  SELECT * FROM search_requests
  WHERE len(query_vector) = 32 AND list_count(query_vector) = 32
    AND NOT list_bool_or(list_transform(query_vector, lambda x: CAST(x AS VARCHAR) IN ('nan', '-nan')))
    AND list_bool_or(list_transform(query_vector, lambda x: x <> 0))
)"""

VECTOR_SEARCH_SQL = f"""WITH {_DOCUMENTS}{_VECTORS},
cands AS (
  SELECT r.request_id, d.id, coalesce(r.k, 10) AS k,
    list_cosine_similarity(CAST(r.query_vector AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) AS score
  FROM vreqs r JOIN documents d ON {_FILTERED} JOIN doc_vectors v ON v.patient_id = d.patient_id
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id) AS rank FROM cands)
WHERE rank <= k"""

ASSISTANT_RETRIEVAL_SQL = f"""WITH {_DOCUMENTS},
kw AS ({KEYWORD_SEARCH_SQL.removesuffix("WHERE rank <= k")}),
vec AS ({VECTOR_SEARCH_SQL.removesuffix("WHERE rank <= k")}),
fused AS (
  SELECT request_id, id, kw.rank AS keyword_rank, vec.rank AS vector_rank,
    coalesce(1 / (60 + kw.rank), 0) + coalesce(1 / (60 + vec.rank), 0) AS score
  FROM kw FULL JOIN vec USING (request_id, id)
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(f.score, 15) DESC, id) AS INTEGER) AS rank,
  id, f.score, keyword_rank, vector_rank, d.content
FROM fused f JOIN documents d USING (id) JOIN search_requests r USING (request_id)
QUALIFY rank <= coalesce(r.k, 10)"""

MESSAGE_DEDUP_SQL = """
SELECT hub_partition, seq_no, enqueued_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY enqueued_at, hub_partition, seq_no) AS rn
  FROM hub_messages) WHERE rn = 1"""

MESSAGE_LATENESS_SQL = f"""WITH {_DECODED}
SELECT hub_partition, CAST(timezone('UTC', enqueued_at) AS DATE) AS enqueued_date,
  CAST(count(*) AS BIGINT) AS messages,
  CAST(count("timestamp") AS BIGINT) AS timed_messages,
  CAST(count(*) FILTER (WHERE epoch_us(enqueued_at) - epoch_us("timestamp") > 7200000000) AS BIGINT)
    AS late_messages,
  CAST(floor(max(epoch_us(enqueued_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM decoded GROUP BY ALL"""

CLINICAL_FHIR_VALIDATION_SQL = f"""WITH {_PATIENT_EVENTS}{_OBSERVATIONS}
SELECT 'known_resource_type' AS rule, CAST(count(*) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE NOT coalesce(resourceType IN ('Patient', 'Observation', 'Encounter', 'Condition'), false))
       AS BIGINT) AS failed FROM decoded
UNION ALL
SELECT 'patient_id_format', count(*), count(*) FILTER (WHERE NOT coalesce(regexp_full_match(resourceId, 'P\\d{{10}}'), false))
FROM decoded WHERE resourceType = 'Patient'
UNION ALL
SELECT 'timestamp_in_range', count(*), count(*) FILTER (WHERE NOT coalesce(
  "timestamp" >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-02-02 00:00:00+00', false))
FROM decoded
UNION ALL
SELECT 'birth_date_valid', count(*), count(*) FILTER (WHERE NOT coalesce(birth_date <= DATE '2024-02-01', false))
FROM patient_events
UNION ALL
SELECT 'observation_has_subject', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM observations
UNION ALL
SELECT 'observation_has_value', count(*), count(*) FILTER (WHERE value IS NULL) FROM observations"""

PATIENT_EPISODES_SQL = f"""WITH {_DECODED}{_OBSERVATIONS},
o AS (SELECT patient_id, "timestamp" FROM observations WHERE patient_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                       OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 86400000000
                     THEN 1 ELSE 0 END AS new
      FROM o WINDOW w AS (PARTITION BY patient_id ORDER BY "timestamp")),
n AS (SELECT *, sum(new) OVER (PARTITION BY patient_id ORDER BY "timestamp", new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_number FROM f)
SELECT patient_id, CAST(episode_number AS BIGINT) AS episode_number, min("timestamp") AS episode_start,
  max("timestamp") AS episode_end, CAST(count(*) AS BIGINT) AS observations
FROM n GROUP BY patient_id, episode_number"""

OBSERVATION_ANOMALIES_SQL = f"""WITH {_DECODED}{_OBSERVATIONS},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY "timestamp") AS rn
                 FROM observations
                 WHERE observation_id IS NOT NULL AND patient_id IS NOT NULL AND code IS NOT NULL
                   AND value IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
),
s AS (
  SELECT observation_id, patient_id, code, "timestamp", value,
    count(value) OVER w AS n, avg(value) OVER w AS trailing_mean, stddev_pop(value) OVER w AS trailing_std
  FROM one
  WINDOW w AS (PARTITION BY patient_id, code ORDER BY "timestamp", observation_id
               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT observation_id, patient_id, code, "timestamp", value, round(trailing_mean, 6) AS trailing_mean,
  round(trailing_std, 6) AS trailing_std, round((value - trailing_mean) / trailing_std, 6) AS z_score
FROM s WHERE n >= 20 AND trailing_std > 0 AND abs((value - trailing_mean) / trailing_std) > 3"""

_ARRIVED_OBSERVATIONS = """,
ao AS (
  SELECT d.*, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS o
  FROM decoded d WHERE resourceType = 'Observation'
),
arrived AS (
  SELECT resourceId AS observation_id,
    regexp_replace(json_extract_string(o, '$.subject.reference'), '^Patient/', '') AS patient_id,
    json_extract_string(o, '$.code.coding[0].code') AS code,
    CASE WHEN json_type(o, '$.valueQuantity.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(o, '$.valueQuantity.value') AS DOUBLE) END AS value,
    "timestamp", enqueued_at, hub_partition, seq_no
  FROM ao
)"""

OBSERVATION_HOURLY_SQL = f"""WITH {_DECODED}{_ARRIVED_OBSERVATIONS},
ok AS (
  SELECT *, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start FROM arrived
  WHERE patient_id IS NOT NULL AND code IS NOT NULL AND "timestamp" IS NOT NULL
    AND epoch_us(enqueued_at) - epoch_us("timestamp") <= 7200000000
)
SELECT patient_id, code, window_start, window_start + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS observations, round(avg(value), 6) AS avg_value, min(value) AS min_value,
  max(value) AS max_value
FROM ok GROUP BY patient_id, code, window_start"""

CRITICAL_OBSERVATION_ALERTS_SQL = f"""WITH {_DECODED}{_ARRIVED_OBSERVATIONS},
limits(code, low, high) AS (VALUES ('hr', 40.0, 130.0), ('sbp', 80.0, 200.0), ('dbp', 40.0, 120.0),
  ('temp', 35.0, 39.5), ('spo2', 88.0, NULL), ('glu', 50.0, 300.0), ('rr', 8.0, 30.0)),
crossed AS (
  SELECT a.*, CASE WHEN a.value < l.low THEN 'low' WHEN a.value > l.high THEN 'high' END AS direction
  FROM arrived a JOIN limits l USING (code)
  WHERE a.observation_id IS NOT NULL AND a.value IS NOT NULL
)
SELECT observation_id, patient_id, code, value, "timestamp", direction FROM (
  SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY enqueued_at, hub_partition, seq_no) AS rn
  FROM crossed WHERE direction IS NOT NULL) WHERE rn = 1"""

CLINICAL_REFRESH_SQL = f"""WITH {_DOCUMENTS}
SELECT 'bronze_clinical_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM decoded
UNION ALL SELECT 'silver_patient_data', count(*) FROM patients
UNION ALL SELECT 'silver_observations', count(*) FROM observations
UNION ALL SELECT 'gold_patient_risk_metrics', count(*) FROM patients
UNION ALL SELECT 'clinical_documents', count(*) FROM documents"""

OBSERVATION_CODE_DAILY_SQL = f"""WITH {_DECODED}{_OBSERVATIONS},
limits(code, low, high) AS (VALUES ('hr', 40.0, 130.0), ('sbp', 80.0, 200.0), ('dbp', 40.0, 120.0),
  ('temp', 35.0, 39.5), ('spo2', 88.0, NULL), ('glu', 50.0, 300.0), ('rr', 8.0, 30.0))
SELECT o.code, CAST(timezone('UTC', o."timestamp") AS DATE) AS event_date,
  CAST(count(*) AS BIGINT) AS observations,
  CAST(count(*) FILTER (WHERE o.value IS NULL) AS BIGINT) AS missing_values,
  CAST(count(*) FILTER (WHERE o.value < l.low) AS BIGINT) AS below_limit,
  CAST(count(*) FILTER (WHERE o.value > l.high) AS BIGINT) AS above_limit,
  min(o.value) AS min_value, max(o.value) AS max_value, round(avg(o.value), 6) AS avg_value
FROM observations o LEFT JOIN limits l ON l.code = o.code
WHERE o.code IS NOT NULL AND o."timestamp" IS NOT NULL
GROUP BY ALL"""

CLINICAL_RETENTION_SQL = f"""
SELECT b.table_name, b.row_count AS rows_before, a.row_count AS rows_after
FROM ({CLINICAL_REFRESH_SQL}) b
JOIN ({CLINICAL_REFRESH_SQL.replace(
    "FROM hub_messages",
    "FROM hub_messages WHERE enqueued_at >= TIMESTAMPTZ '2023-12-03 00:00:00+00'")}) a
USING (table_name)"""
