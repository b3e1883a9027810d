import tempfile
import zlib

import pytest

from orderlake.llm import sharding


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="shards-")


def test_every_document_has_one_gapless_place(spark, folder):
    rows = [(i, "é" * (i * 37 % 900), i) for i in range(3000)] + [(7, "é" * 259, 0), (None, None, 0), (-4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = sharding.shard_documents(docs, folder, 10).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    held = [sum(r.size for r in got if r.shard == k) for k in range(10)]
    assert max(held) - min(held) < 0.01 * sum(held) / 10
    for k in range(10):
        own = sorted(r.position for r in got if r.shard == k)
        assert own == list(range(len(own)))


def test_empty_table(spark, folder):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), folder).count() == 0


def test_growing_moves_few_slots_and_only_into_the_new_shard():
    sizes = [100 + i % 50 for i in range(2000)]
    old = sharding.first_map(sizes, 9)
    new = sharding.rebalanced(old, sizes, 10)
    moved = [i for i in range(2000) if old[i] != new[i]]
    held = [sum(s for s, k in zip(sizes, new) if k == shard) for shard in range(10)]
    assert {new[i] for i in moved} == {9}
    assert len(moved) < 230
    assert max(held) <= 1.01 * sum(sizes) / 10
    assert sharding.rebalanced(new, sizes, 10) == new


def test_removing_a_shard_moves_its_slots_only():
    sizes = [10] * 900
    old = sharding.first_map(sizes, 10)
    new = sharding.rebalanced(old, sizes, 9)
    assert all(a == b for a, b in zip(old, new) if a != 9)
    assert max(new) == 8


def test_stored_versions_stay(spark, folder):
    sharding.save_map(spark, folder, 1, [0, 1, 0])
    sharding.save_map(spark, folder, 2, [0, 1, 2])
    assert [r.shard for r in sharding.load_map(spark, folder, 1).orderBy("virtual_slot").collect()] == [0, 1, 0]
    with pytest.raises(ValueError):
        sharding.load_map(spark, folder, 3)
    with pytest.raises(Exception):
        sharding.save_map(spark, folder, 2, [1, 1, 1])
