"""Each query against its reference SQL in DuckDB, on the regular tables and on the odd ones."""

import pytest

import compare
from refinery.plans import clinical_jobs as cj
from refinery.plans import clinical_sql as cs
from refinery.plans.summary_months import updated_summary


TINY_CASES = ["bar_staging", "silver_bars", "fetch_revisions", "bar_file_null_check", "bar_file_range_check",
              "minute_bar_resample", "patient_records", "keyword_search", "vector_search"]


def test_small_scoring_blocks_match_reference_sql(spark, sf001, scratch):
    """Exact block-scored search gives the same answer when cut into many document and request blocks."""
    from refinery.plans import search
    from refinery.sources import tables

    docs = cj.documents_table(spark, sf001, workspace=scratch)
    reqs, vecs = tables.search_requests(spark, sf001), tables.note_vectors(spark, sf001)
    compare.assert_same(search.vector_search(reqs, docs, vecs, max_cells=500), cs.VECTOR_SEARCH_SQL, sf001)
