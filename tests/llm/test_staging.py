from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pytest

from millwatch.llm import staging
from millwatch.llm.portions import map_groups, map_chunks
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, small_batches):
    df = spark.range(900).selectExpr("if(id < 300, -1, id % 200) AS key")
    batches_df = map_groups(
        df,
        "key",
        lambda batch: {"keys": [batch["key"].to_pylist()]},
        "keys array<long>",
        10,
    )
    batch_keys = [row["keys"] for row in batches_df.collect()]
    assert sorted(key for keys in batch_keys for key in set(keys)) == list(
        range(-1, 200)
    )
    assert sum(map(len, batch_keys)) == 900 and len(batch_keys) < 100
    assert all(len(keys) - keys.count(-1) <= 12 for keys in batch_keys)


def test_map_chunks_limits_bytes_without_splitting_oversized_text(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', if(id = 50, 5000, 100)) AS text"
    )
    sizes_df = map_chunks(
        df,
        lambda chunk: {"size": [pc.sum(pc.binary_length(chunk["text"]))]},
        "size long",
        1000,
    )
    *other_sizes, max_size = sorted(row.size for row in sizes_df.collect())
    assert max(other_sizes) == 1000 and max_size == 5000 and sum(other_sizes) == 9900


@pytest.mark.parametrize("setting, megabytes", [(None, 4), ("1m", 1)])
def test_arrow_batch_size_uses_small_default_unless_set_in_session(
    spark, setting, megabytes
):
    session = spark.newSession()
    if setting:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", setting)
    df = session.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS body")
    sizes_df = map_chunks(df, lambda batch: {"size": [batch.nbytes]}, "size long")
    assert round(max(row.size for row in sizes_df.collect()) / 2**20) == megabytes


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "_BLOOM_ADDRESS_BITS", 8)
    filtered_df = staging.bloom_prefilter(spark.range(100_000), spark.range(1000), "id")
    ids = [row.id for row in filtered_df.collect()]
    assert set(range(1000)) < set(ids) and len(set(ids)) == len(ids) < 3000
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)


def test_temporary_staging_table_is_deleted_and_materialized_result_remains(spark):
    with staging.stage_briefly(spark.range(10)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        total_df = staging.materialize(staged_df.selectExpr("sum(id) AS total"))
    assert not staging_dir.exists() and total_df.collect() == [(45,)]
