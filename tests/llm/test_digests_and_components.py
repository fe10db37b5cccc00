"""Exact copies, Merkle proofs and whitening, against plain versions of the same rules."""

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstream.llm import exact_dedup, merkle, queries, whitening

LONG = "The same start for both of these texts, and more. " * 2


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("digits", [(4, 8), (64, 64)])
def test_exact_groups(spark, odd, clashing, empty, monkeypatch, digits):
    monkeypatch.setattr(exact_dedup, "_FIRST_BYTES", digits[0])
    monkeypatch.setattr(exact_dedup, "_GROWTH", digits[1])
    texts = [LONG + "a", LONG + "b", LONG + "a", "a", "b", "a ", "a\t\n", "é", "e", None, "", " "]
    many = spark.createDataFrame([(i % 50, texts[i % 12]) for i in range(100)], "doc_id long, text string").repartition(4)
    for table in (many, odd, clashing, empty):
        text = exact_dedup.single_spaced(F.col("text"))
        found = exact_dedup.exact_groups(table, text, "doc_id", "text").collect()
        groups = defaultdict(list)
        for row in table.collect():
            groups[re.sub("[ \t-\r]+", " ", row["text"] or "")].append(row["doc_id"])
        stay = defaultdict(list)
        for row in found:
            key = re.sub("[ \t-\r]+", " ", row["row"]["text"] or "")
            ids = [i for i in groups[key] if i is not None]
            assert (row["keep_id"], row["group_size"]) == (min(ids, default=None), len(groups[key]))
            if row["kept"]:
                stay[key].append(row["row"]["doc_id"])
        assert len(found) == table.count()
        assert stay == {key: [min((i for i in ids if i is not None), default=None)] for key, ids in groups.items()}
    left = exact_dedup.without_copies(clashing, F.col("text"))
    assert left.columns == clashing.columns and left.count() == 10


def climb(nodes):
    """The root over ``nodes``, and for each node the digests beside its way up."""
    paths, places = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % 16
            path.append((*nodes[first:at], *nodes[at + 1 : first + 16]))
        places = [at // 16 for at in places]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_manifest(spark, monkeypatch, levels):
    """Trees of one leaf up to several rounds of exchange, with whole and broken ends."""
    monkeypatch.setattr(merkle, "_BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "b": 16, "a": 17, "é": 256, "z": 700, **{f"s{i:02}": 1 + i for i in range(14)}}
    rows = [(tree, i, digest(str(tree), str(i))) for tree, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows, "tree string, id long, leaf string").repartition(7)
    proofs = merkle.manifest(leaves.withColumn("row", F.struct("tree", "id")), "id")
    proofs = proofs.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.path_digest(F.col("path")))
    found = {tuple(row["row"]): row for row in proofs.drop("path").collect()}
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    trees = [climb([digest(str(tree), str(i)) for i in range(sizes[tree])]) for tree in names]
    root, tops = climb([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for name, (subroot, paths), top in zip(names, trees, tops):
        for i, path in enumerate(paths):
            row = found[name, i]
            assert (row["subroot"], row["root"], row["folded"]) == (subroot, root, root)
            assert row["proof"] == digest(*(node for level in [*path, *top] for node in level))


def written(table, folder, name):
    table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_manifest_job_finds_altered_rows(spark, odd, clashing, empty, tmp_path):
    for i, table in enumerate((odd, clashing, empty)):
        rows = queries.dataset_manifest(spark, written(table, tmp_path / str(i), "documents")).collect()
        texts = {row["doc_id"]: row["text"] or "" for row in table.collect()}
        assert len(rows) == table.count() and len({row["root"] for row in rows}) <= 1
        for row in rows:
            altered = row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 5 == 0
            text = texts[row["doc_id"]]
            assert row["verified"] == (not altered or text == text.lower())


@pytest.mark.parametrize("shape", [(500, 24), (5, 9), (1, 3), (40, 1)])
def test_singular_vectors(shape):
    rng = np.random.default_rng(3)
    for rows in (rng.standard_normal(shape), rng.standard_normal(shape) * np.logspace(0, -7, shape[1]), np.ones(shape), np.eye(*shape)):
        triangle = np.zeros((shape[1], shape[1]))
        found = np.linalg.qr(rows, mode="r")
        triangle[: len(found)] = found
        values, vectors = whitening.singular(triangle, shape[1])
        expected = np.linalg.svd(rows, compute_uv=False)
        assert len(values) == (expected > 1e-12 * expected[0]).sum()
        np.testing.assert_allclose(values, expected[: len(values)], rtol=1e-8)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
        np.testing.assert_allclose(np.linalg.norm(rows @ vectors, axis=0), values, rtol=1e-8)


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))).astype("float32").tolist()
    odd_ones = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:1] * 40 + odd_ones)] + [(None, vectors[7])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("n", F.lit("mine")).repartition(3)
    found = queries.whitened_embeddings(spark, written(table, tmp_path, "embeddings")).toPandas()
    whole = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    sums = whole.sum(0)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, directions = values[:-17:-1], directions[:, :-17:-1]
    expected = (whole - sums / 300) @ directions / np.sqrt(values)
    assert len(found) == 341 * 16 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-9
    given = found[found["vec_id"] < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(given * np.sign((given * expected).sum(0)), expected, atol=1e-7)
    first = found[(found["component"] == 1) & (found["vec_id"] < 300)].sort_values("vec_id")
    assert first["deviation"].tolist() == ((300 * whole - sums) ** 2).sum(1).tolist()
    np.testing.assert_allclose(first["explained"].iloc[0], values[0] / np.trace(np.cov(whole.T, bias=True)), rtol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, tmp_path, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert queries.whitened_embeddings(spark, written(table, tmp_path, "embeddings")).count() == 0
