import hashlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of the nodes and each node's siblings, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = tree([h(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:]))] + above[i] for i, run in enumerate(runs) for k in range(len(run))]


def expected(rows):
    groups = {}
    for source, doc_id, leaf in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, above = tree([below[s][0] for s in names])
    return sorted((str(s), leaf, below[s][0], root, path + above[i]) for i, s in enumerate(names)
                  for (*_, leaf), path in zip(sorted(groups[s]), below[s][1]))


def found(df):
    return sorted((str(r.source), r.leaf, r.subroot, r.root, [(p.left, p.right) for p in r.path]) for r in df.collect())


SCHEMA = "source string, doc_id long, leaf string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 3, "b": 10}, {"a": 800, None: 1, "é": 27, "z": 729, "A": 28}])
def test_equals_plain_recursion(spark, sizes):
    rows = [(s, (i * 7919) % n, h(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    assert found(merkle.manifest(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_blocks_above_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 3)
    rows = [("hot" if i % 4 else f"s{i % 44}", i, h(str(i))) for i in range(300)]
    assert found(merkle.manifest(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [("a", 1, h("x")), ("a", 1, h("x")), ("a", 1, h("b")), ("a", None, h("c")), (None, None, h("d"))]
    df = spark.createDataFrame(rows, SCHEMA)
    for name in ("root", "path", "position", "group", "range", "node", "size", "block", "top"):
        df = df.withColumn(name, F.lit(5))
    out = merkle.manifest(df)
    assert found(out) == expected(rows)
    assert {r.position for r in out.collect()} == {5} and len(set(out.columns)) == len(out.columns)


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_proof_shows_tampering(spark):
    docs = spark.createDataFrame([(i, "s", None if i == 3 else f"text {i}\n") for i in range(20)], "doc_id long, source string, text string")
    leaf = merkle.record_digest(F.col("doc_id"), F.col("text"))
    out = merkle.manifest(docs.withColumn("leaf", leaf))
    lost = merkle.record_digest(F.col("doc_id"), F.replace("text", F.lit("\n"), F.lit("")))
    checked = out.select("doc_id", (merkle.climb(F.col("leaf"), F.col("path")) == F.col("root")).alias("whole"),
                         (merkle.climb(lost, F.col("path")) == F.col("root")).alias("altered")).collect()
    assert all(r.whole for r in checked)
    assert [r.doc_id for r in checked if r.altered] == [3]


def test_values_cannot_trade_places(spark):
    rows = [("ab", "c"), ("a", "bc"), ("-", None), (None, "-"), ("é", ""), ("", "é")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.record_digest(F.col("a"), F.col("b"))).collect()]
    assert got[0] == h("2:ab", "1:c") and got[2] == h("1:-", "-") and got[4] == h("2:é", "0:")
    assert len(set(got)) == 6
