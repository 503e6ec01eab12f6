"""Physical plans of the core transforms: built-in expressions only, partitioned windows, pruned scans."""

import pytest

from refinery.plans import clinical, market, search
from refinery.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def frames(spark, data_root):
    folder = f"{data_root}/sf0.01"
    bronze = tables.bar_fetches(spark, folder)
    silver = market.silver_bars(market.stage_bars(bronze))
    events = clinical.decode_messages(tables.hub_messages(spark, folder))
    patients = clinical.patient_records(events)
    obs = clinical.observation_records(events)
    risk = clinical.patient_risk(patients, clinical.observation_stats(obs))
    docs = search.documents(clinical.patient_risk(clinical.latest_patients(patients), clinical.observation_stats(obs)))
    return {
        "silver": silver,
        "daily_metrics": market.daily_metrics(silver),
        "symbol_summary": market.symbol_summary(silver),
        "calendar_averages": market.calendar_moving_averages(silver),
        "return_anomalies": market.return_anomalies(silver),
        "patients": patients,
        "observations": obs,
        "risk": risk,
        "documents": docs,
        "postings": search.postings(docs),
    }


NAMES = ["silver", "daily_metrics", "symbol_summary", "calendar_averages", "return_anomalies", "patients",
         "observations", "risk", "documents", "postings"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_core_transforms(frames, name):
    plan = _plan(frames[name])
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", NAMES)
def test_no_single_partition_window_or_exchange(frames, name):
    plan = _plan(frames[name])
    assert "SinglePartition" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and ", [" in line  # partitioned window


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    from refinery.plans import market_jobs

    plan = market_jobs.period_bars(spark, f"{data_root}/sf0.01", "1mo")._jdf.queryExecution().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("LessThan(date," in line and "GreaterThanOrEqual(date," in line for line in pushed), plan
    from refinery import schemas

    raw = spark.read.schema(schemas.HUB_MESSAGES).parquet(f"{data_root}/sf0.01/hub_messages.parquet")
    decoded = clinical.decode_messages(raw).select("resourceType")
    text = decoded._jdf.queryExecution().toString()
    assert "ReadSchema: struct<body:binary>" in text, text
