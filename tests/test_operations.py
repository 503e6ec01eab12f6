"""Operations without a fixed output: role views, change feed, embeddings, index upserts."""

import numpy as np
import pytest

from refinery.plans import clinical, clinical_jobs, search
from refinery.sources import tables


@pytest.fixture(scope="module")
def events(spark, data_root):
    return clinical.decode_messages(tables.hub_messages(spark, f"{data_root}/sf0.01")).cache()


def test_index_versions_add_up(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows = clinical_jobs.index_versions(spark, folder, workspace=scratch).collect()
    versions = {r["version"]: r["documents"] for r in rows}
    assert sorted(versions) == [1, 2, 3, 4]
    before = 0
    for v in sorted(versions):
        added = sum(r["change"] == "added" for r in rows if r["version"] == v)
        assert versions[v] == before + added
        before = versions[v]
    assert before == clinical_jobs.document_frame(spark, folder).count()
