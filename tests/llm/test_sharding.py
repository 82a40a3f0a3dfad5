"""Tests for sharding with jump consistent hashing, using the published algorithm as the reference."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealerlake.llm.queries import document_shards
from dealerlake.llm.sharding import (
    MULTIPLIER,
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from dealerlake.session import create_small_df
from tests.llm.texts import (
    collect_dicts,
    create_docs_df,
    count_python_operators,
    table,
    with_extra_columns,
)
from tests.support import collect_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    rng = random.Random(shards)
    keys = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
        ]
    )
    keys_df = create_small_df(spark, [(key,) for key in keys], "key bigint")
    actual = collect_tuples(
        keys_df.withColumn("shard", jump_hash(F.col("key"), shards))
    )
    assert actual == [(key, reference_jump_hash(key, shards)) for key in keys]


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    transitions = collect_tuples(
        spark.range(20_000)
        .groupBy(shard_for_key("id", 9), shard_for_key("id", 10))
        .count()
    )
    assert all(after in (before, 9) for before, after, _ in transitions)
    assert sum(count for _, after, count in transitions if after == 9) == pytest.approx(
        2000, rel=0.1
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)


def test_null_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "long " * 200_000),
        *[(7, "same")] * 30,
    ]
    rows += [(7, str(n)) for n in range(30)]
    docs_df = with_extra_columns(
        table(spark, rows), "row", "lane", "turn", "count", "before", "SLOT"
    )
    sharded_rows = collect_dicts(assign_shards(docs_df, 3))
    assert (
        len(sharded_rows) == len(rows)
        and len({row["shard"] for row in sharded_rows if row["doc_id"] == 7}) == 1
    )
    assert {
        row[name]
        for row in sharded_rows
        for name in ("row", "lane", "turn", "count", "before")
    } == {"extra"}
    assert_contiguous_slots(sharded_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), 3).count() == 0


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded_df = assign_shards(create_docs_df(spark, map(str, range(100))), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert collect_tuples(written_df, "doc_id", "slot") == collect_tuples(
        sharded_df.where("shard = 2"), "doc_id", "slot"
    )


def test_report_assigns_shard_to_every_sample_document(spark, sample, documents):
    report_df = document_shards(spark, sample)
    rows = collect_dicts(report_df)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert {row["shard"] for row in rows} == set(range(24))
    assert all(
        row["grown_shard"] in (row["shard"], 24) for row in rows
    ) and not count_python_operators(report_df)
    assert_contiguous_slots(rows)
