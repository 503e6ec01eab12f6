"""Approximate queries against exact brute-force answers, within their stated error."""

import pytest
from pyspark.sql import functions as F

from refinery.functions.timeconv import utc_date
from refinery.plans import clinical, clinical_jobs
from refinery.sources import tables


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_vector_search_approx_recall(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    docs = clinical_jobs.documents_table(spark, folder)
    from refinery.plans import search

    reqs, vecs = tables.search_requests(spark, folder), tables.note_vectors(spark, folder)
    exact = search.vector_search(reqs, docs, vecs).collect()
    approx = search.vector_search_approx(reqs, docs, vecs).collect()
    want, got = {}, {}
    for r in exact:
        want.setdefault(r["request_id"], {})[r["id"]] = r["score"]
    for r in approx:
        got.setdefault(r["request_id"], {})[r["id"]] = r["score"]
    assert want, "no request had candidates"
    recalls = [len(set(got.get(q, {})) & set(ids)) / len(ids) for q, ids in want.items()]
    assert sum(recalls) / len(recalls) >= 0.9
    for q, ids in got.items():  # returned scores are exact cosines
        for i, s in ids.items():
            if i in want.get(q, {}):
                assert s == pytest.approx(want[q][i], abs=1e-9)
    ranks = {}
    for r in approx:
        ranks.setdefault(r["request_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_pruned_search_finds_the_exact_matches(spark, data_root):
    from refinery.plans import search

    folder = f"{data_root}/sf0.01"
    docs = clinical_jobs.documents_table(spark, folder)
    reqs, vecs = tables.search_requests(spark, folder), tables.note_vectors(spark, folder)
    pruned = search.vector_search_approx(reqs, docs, vecs)
    exact = search.vector_search(reqs, docs, vecs)
    # Both rank by scores of six decimals; the last bits depend on the block that a score was computed in.
    found = [sorted((*r[:3], round(r[3], 6)) for r in df.collect()) for df in (pruned, exact)]
    assert found[0] == found[1]


def test_daily_active_patients_within_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    est = {r["event_date"]: r["active_patients"] for r in clinical_jobs.daily_active_patients(spark, folder).collect()}
    obs = clinical.observation_records(clinical.decode_messages(tables.hub_messages(spark, folder)))
    exact = {r["d"]: r["n"] for r in obs.filter(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy(utc_date("timestamp").alias("d")).agg(F.countDistinct("patient_id").alias("n")).collect()}
    assert set(est) == set(exact)
    within = [abs(est[d] - n) <= 0.05 * n + 1 for d, n in exact.items()]
    assert sum(within) >= 0.95 * len(within)
    assert all(abs(est[d] - n) <= 0.15 * n + 1 for d, n in exact.items())


def test_percentiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["code"]: r for r in clinical_jobs.value_percentiles(spark, folder).collect()}
    obs = clinical.observation_records(clinical.decode_messages(tables.hub_messages(spark, folder)))
    vals = obs.filter(F.col("code").isNotNull() & F.col("value").isNotNull()).select("code", "value").toPandas()
    for code, grp in vals.groupby("code"):
        v = grp["value"].to_numpy()
        n = len(v)
        row = got[code]
        assert row["observations"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = row[name]
            assert x in set(v)
            assert (v < x).sum() <= (q + 0.01) * n
            assert (v <= x).sum() >= (q - 0.01) * n
