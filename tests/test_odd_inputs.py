"""Inputs that providers and hubs send now and then; all are made up for the test."""

import pytest
from pyspark.sql import functions as F

from refinery.functions import clinical as fc
from refinery.operators.topk import MAX_BLOCK_ROWS, grid_blocks
from refinery.sources.listing import _bronze_columns


@pytest.mark.parametrize("body, good", [
    ('{"resourceType": "Patient"}', True), ('\n\t {"resourceType": "Patient"} \n', True),
    ('{"resourceType": "Patient"} trailing<html>', False), ('[{"resourceType": "Patient"}]', False), ('{"resourceType": "Pat', False),
])
def test_a_body_is_decoded_or_malformed(spark, body, good):
    row = spark.createDataFrame([(bytearray(body, "utf8"),)], "body binary")
    text = fc.body_text("body")
    got = row.select(fc.is_json_object(text, fc.parse_envelope(text)).alias("whole"), *fc.envelope_columns("body")).first()
    assert got.whole == good and (got.resourceType == "Patient") == good


def test_odd_volumes_and_prices_are_read(spark):
    rows = spark.createDataFrame([(float("nan"), "oops"), (6.7, "1.5"), (6.5, None)], "volume double, open string")
    got = rows.select(*_bronze_columns(set(rows.columns), F.lit("f"))).select("volume", "open").collect()
    assert [tuple(r) for r in got] == [(None, None), (7, 1.5), (6, None)]


def test_no_block_holds_a_whole_index():
    for docs, requests in ((20_000_000, 1), (1, 20_000_000), (3_000, 200), (10**9, 10**6)):
        d, r = grid_blocks(docs, requests)
        assert docs / d <= MAX_BLOCK_ROWS and requests / r <= MAX_BLOCK_ROWS
