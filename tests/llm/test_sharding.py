"""Every document gets one place in shards of near equal size that are boxes over its metadata."""

from __future__ import annotations

import random
import zlib

import pytest

from topiclake.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, n long, size string"


def made_up(n, seed=1):
    rng = random.Random(seed)
    sources = ["hot"] * 6 + [f"s{i}" for i in range(9)] + [None]
    return [(i, "é" * rng.randint(0, 40), rng.choice(sources), rng.choice([None, *range(50)]), "clash") for i in range(n)]


@pytest.mark.parametrize("shards", [1, 3, 8, 13])
def test_places_are_complete_and_sizes_near_equal(spark, shards):
    rows = made_up(3000)
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), ["source", "n"], shards).collect()
    texts = {r[0]: r[1].encode() for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in got)
    sizes, slots = [0] * shards, [[] for _ in range(shards)]
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots)
    assert max(sizes) - min(sizes) <= 4 * 81


def test_a_shard_holds_documents_that_resemble_each_other(spark):
    rows = [(i, "x" * 20, f"s{i % 4}", i // 4, "") for i in range(4000)]
    got = {r.doc_id: r.shard for r in shard_documents(spark.createDataFrame(rows, SCHEMA), ["source", "n"], 16).collect()}
    for shard in range(16):
        own = [i for i, s in got.items() if s == shard]
        sources, numbers = {i % 4 for i in own}, [i // 4 for i in own]
        assert len(sources) <= 2 and max(numbers) - min(numbers) <= 510


def test_target_size_sets_the_number_of_shards(spark):
    df = spark.createDataFrame(made_up(500), SCHEMA)
    total = sum(2 * len(r[1]) // 2 * 2 + 1 for r in made_up(500))
    got = shard_documents(df, ["n"], target_bytes=total // 5)
    assert got.select("shard").distinct().count() == 5


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, None)] * 400 + [(7, "same", "a", 1, "")] * 400
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), ["source", "n"], 4).groupBy("shard").sum("size").collect()
    assert len(got) == 4 and max(r[1] for r in got) - min(r[1] for r in got) <= 10
    empty = shard_documents(spark.createDataFrame([], SCHEMA), ["source", "n"], 4)
    assert empty.count() == 0 and empty.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    assert shard_documents(spark.createDataFrame(made_up(2), SCHEMA), ["n"], 8).count() == 2
