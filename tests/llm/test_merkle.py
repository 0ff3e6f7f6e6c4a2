"""The Merkle manifest against a tree built by hand, with odd rows and several arrays of slots."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabstudy.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(level):
    while len(level) > 1:
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0]


def expected_roots(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: climb([leaf for _, _, leaf in sorted(
        (r[0] is not None, r[0] or 0, leaf_of(r)) for r in groups[g])]) for g in order}
    return subroots, climb([subroots[g] for g in order])


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    proofs = merkle.manifest(docs.select("doc_id", "lang", merkle.row_hash(*COLUMNS).alias("leaf")))
    return proofs.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("place"), F.col("path")))


@pytest.mark.parametrize("levels", [2, 12])
def test_roots_and_proofs_match_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "ARRAY_LEVELS", levels)
    monkeypatch.setattr(merkle, "DIGIT", 4)
    rows = [(i * i * 37 - 500, "s", lang, i, f"text {i}") for i in range(45) for lang in ("de", "en")[: 1 + i % 2]]
    rows += [(1 << 62, None, None, None, None), (7, "s", "é", 3, "ümläut"), (8, "s", "", 3, ""), (-9, "s", "é", 0, "x" * 5000), (63, "s", "é", 0, "")]
    found = manifest(spark, rows).collect()
    subroots, root = expected_roots(rows)
    assert sorted(r.leaf for r in found) == sorted(map(leaf_of, rows))
    assert {r.root for r in found} == {root} == {r.folded for r in found}
    assert {r.group: r.subroot for r in found} == subroots


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(5, "a", "en", 1, "x"), (5, "a", "en", 1, "x"), (5, "b", "en", 1, "y"), (None, "c", "en", 1, "z"),
            (None, "d", "en", 2, "z"), (6, "a", "en", 1, "x")]
    found = manifest(spark, rows).collect()
    assert len(found) == len(rows)
    assert sorted(r.place for r in found) == list(range(6))
    assert {r.root for r in found} == {r.folded for r in found} == {expected_roots(rows)[1]}


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, "s", "en", i, "t") for i in range(9)]
    proofs = manifest(spark, rows)
    changed = merkle.folded_root(F.sha2(F.lit("other"), 256), F.col("place"), F.col("path"))
    assert proofs.where(changed == F.col("root")).isEmpty()


def test_one_row_and_no_row(spark):
    only = manifest(spark, [(1, None, "en", 2, "t")]).first()
    assert only.leaf == only.subroot == only.root == only.folded and only.path == []
    assert manifest(spark, []).isEmpty()
