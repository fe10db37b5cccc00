"""Operators that compare or weigh documents, against plain versions of the same rules."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillstream.llm import line_dedup, mixing, simhash
from tillstream.llm.components import connected_components


def key(line):
    return line.strip(" \t\n\v\f\r").encode().lower().decode()


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, odd, clashing, empty, keep_first):
    rng = np.random.default_rng(1)
    rows = [(i, "\n".join(rng.choice(["common", " Common ", "rare%d" % (i % 70), "own%d" % i, "", "x"], 9))) for i in range(200)]
    many = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for table, least in ((many, 3), (odd, 2), (clashing, 3), (empty, 2)):
        documents = {(row["doc_id"], row["text"]): (row["text"] or "").split("\n") for row in table.collect()}
        holders = defaultdict(set)
        for name, lines in documents.items():
            for i, line in enumerate(lines):
                holders[key(line)].add((name, i))
        shared = {k for k, places in holders.items() if k and len({name for name, _ in places}) >= least}
        found = line_dedup.drop_shared_lines(table, least, keep_first).collect()
        assert len(found) == table.count()
        left = Counter()
        for row in {(row["doc_id"], row["text"]): row for row in found}.values():
            kept = row["cleaned"]["text"].split("\n")
            lines = documents[row["doc_id"], row["text"]]
            left.update(k for k in map(key, kept) if k in shared)
            rest = [line for line in lines if key(line) not in shared]
            assert row["cleaned"]["n_lines"] == len(lines)
            if not keep_first:
                assert row["cleaned"]["text"] == "\n".join(rest) and row["cleaned"]["n_dropped"] == len(lines) - len(rest)
        assert left == Counter(dict.fromkeys(shared, 1) if keep_first else {})


def test_a_repeated_row_keeps_the_first_copy_of_a_line(spark):
    # Of three hashes in one partition, the middle one is inside and the others touch its edges.
    places = [(high, 0, doc, 5, position) for high in (1, 2, 3) for doc in (1, 1, 2, 3) for position in (0, 4)]
    lines = spark.createDataFrame(places, "high long, low long, doc_id long, text_hash long, position int").coalesce(1)
    for least in (1, 3):
        dropped = Counter((row["doc_id"], row["position"]) for row in line_dedup.shared_lines(lines, least, keep_first=True).collect())
        assert dropped == {(1, 4): 6, (2, 0): 3, (2, 4): 3, (3, 0): 3, (3, 4): 3}
    text = "shared line\nown"
    documents = spark.createDataFrame([(i, text) for i in (1, 1, 2, 3)], "doc_id long, text string")
    cleaned = line_dedup.drop_shared_lines(documents, 3, keep_first=True).collect()
    assert Counter((row["doc_id"], row["cleaned"]["text"]) for row in cleaned) == {(1, text): 2, (2, ""): 1, (3, ""): 1}


def test_shared_lines_tell_null_and_large_ids_apart(spark):
    large = 2**60
    rows = [(None, "often\n" * 10 + "large"), *((large + i, "large\nrare") for i in range(1, 10))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    cleaned = {row["doc_id"]: row["cleaned"]["text"] for row in line_dedup.drop_shared_lines(documents, 10).collect()}
    assert cleaned == {None: "often\n" * 9 + "often"} | {large + i: "rare" for i in range(1, 10)}


def test_near_fingerprints_miss_no_link(spark):
    rng = np.random.default_rng(2)
    values = [int(v) for v in rng.integers(-(2**63), 2**63, 150)]
    for _ in range(250):  # walk away from earlier values, a few bits at a time
        value = values[rng.integers(len(values))]
        for bit in rng.choice(64, rng.integers(1, 4), replace=False):
            value ^= 1 << int(bit) if bit < 63 else -(2**63)
        values.append(value)
    values = np.unique(np.array([0, 1, 2, 4, *values], np.int64))
    expected = grouped(values, lambda a, rest: np.bitwise_count((rest ^ a).view(np.uint64)) <= 2)
    links = simhash.near_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"))
    roots = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert {int(v): roots.get(int(v), int(v)) for v in values} == expected


def grouped(values, near):
    groups, left = {}, values
    while len(left):
        queue, group, left = [left[0]], [left[0]], left[1:]
        while queue:
            close = near(queue.pop(), left)
            queue.extend(left[close])
            group.extend(left[close])
            left = left[~close]
        groups |= {int(v): int(min(group)) for v in group}
    return groups


def test_long_chains_are_one_component(spark):
    chain = spark.range(200).selectExpr("id * 7 % 201 as a", "(id + 1) * 7 % 201 as b")
    other = spark.createDataFrame([(-5, -6), (-5, -5), (1000, 999)], "a long, b long")
    roots = {row["node"]: row["root"] for row in connected_components(chain.union(other)).collect()}
    assert roots == {i: 0 for i in range(201)} | {-5: -6, -6: -6, 1000: 999, 999: 999}


def test_simhash_groups(odd, clashing, empty):
    for table in (odd, clashing):
        groups = [(row["doc_id"], row["component_id"]) for row in simhash.near_duplicate_groups(table).collect()]
        assert len(groups) == table.count() and dict(groups)[2] == 1 and dict(groups)[6] == 4 and groups.count((11, 11)) == 2
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_source_targets(spark):
    sizes = {"b": 100, "a": 1, None: 500, "c": 0, "é": 40, "d": 7}
    weights, total = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1])), sum(sizes.values())
    expected, free, below = dict.fromkeys(sizes, 0.0), float(total), set(sizes)
    while free > 1e-9:
        share = free / sum(weights[s] for s in below)
        free = 0.0
        for source in sorted(below, key=str):
            expected[source] += share * weights[source]
            if expected[source] >= 3 * sizes[source]:
                free += expected[source] - 3 * sizes[source]
                expected[source] = 3.0 * sizes[source]
                below.discard(source)
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row["source"]: row["target"] for row in mixing.source_targets(table, (5, 2, 1), 3).collect()}
    assert found == pytest.approx(expected)


def test_mix(spark, odd, clashing, empty):
    for table in (odd, clashing):
        mix = mixing.mix_sources(table).collect()
        assert len(mix) == table.count() and sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(table).collect()))
        copies = Counter(row["doc_id"] for row in mixing.mixed_documents(table).collect())
        assert copies == Counter({i: n for i, n in Counter(i for row in mix for i in [row["doc_id"]] * row["copies"]).items()})
    rows = [(i, "word " * (1 + i % 50), "s%d" % (i % 4 // 2)) for i in range(2000)]
    big = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for row in big:
        taken[row["target"]] += row["copies"] * row["size"]
    assert len(taken) == 2 and all(abs(words - target) <= 50 for target, words in taken.items())
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_pipeline_stages_keep_the_columns(spark, clashing, empty, tmp_path):
    for number, table in enumerate((clashing, empty)):
        documents = table
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, documents, "").write.parquet(f"{tmp_path}/{number}/{name}")
            documents = spark.read.parquet(f"{tmp_path}/{number}/{name}")
            if name != "tokens":
                assert documents.columns == table.columns
    assert documents.count() == 0


def test_pipeline_keeps_one_copy(spark, odd, tmp_path):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, odd, "").collect()
    assert Counter(row["doc_id"] for row in kept) == Counter({1: 1, 3: 1, 4: 1, 7: 1, 8: 1, 9: 1, 10: 1, None: 1, 11: 1})


def test_near_copies_without_an_id_of_their_own_go_too(spark):
    a, b, c = "one two three four five", "six seven eight nine ten", "red green blue"
    rows = [(None, a, "y"), (None, a, "x"), (5, b, "z"), (5, b, "y"), (5, c, "x"), (5, c, "x"), (None, c, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a, "x"), (5, b, "y"), (5, c, "x")])
