"""Pages of a sorted table, each read from the slices that hold it."""

import os
import shutil

from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.operators import registry
from ballotbox.operators.paging import index_pages
from ballotbox.plans.registry import voter_roll_index
from tests.conftest import data_dir


def test_pages_cover_the_roll_once_in_order(spark):
    index = voter_roll_index(spark, data_dir("sf0.001"))
    small = index_pages(index.slices.drop("slice"), index.order, slice_rows=100)
    assert len(small.before) > 3
    early = registry.page(index.slices.drop("slice"), index.order, 150, 2)
    assert sorted(map(str, small.page(150, 2).select(early.columns).collect())) == sorted(map(str, early.collect()))
    size = 97
    seen = [r for k in range(1, -(-small.rows // size) + 1) for r in sorted(
        small.page(size, k).select("position", "id").collect())]
    assert [r.position for r in seen] == list(range(1, small.rows + 1))
    ids = [r.id or "" for r in seen]
    assert ids == sorted(ids)
    assert small.page(size, small.rows).count() == 0


def test_the_last_page_reads_only_its_own_slices(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"))
    index = index_pages(rows, [F.format_string("%05d", F.col("id").cast("int"))], slice_rows=100)
    folder = os.path.dirname(os.path.dirname(index.slices.inputFiles()[0])).removeprefix("file:").replace("///", "/")
    for number in list(index.before)[:-1]:  # written by this test a moment ago
        shutil.rmtree(os.path.join(folder, f"slice={number}"))
    assert sorted(int(r.id) for r in index.page(10, 100).collect()) == list(range(990, 1000))


def test_an_empty_table_has_no_pages(spark):
    index = index_pages(spark.createDataFrame([], schemas.VOTERS), registry.roll_order())
    assert index.page(20, 1).count() == 0
