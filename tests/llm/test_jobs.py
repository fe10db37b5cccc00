"""The corpus jobs column by column, and the pipeline stage by stage, on small made-up tables."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from tillstream.llm import byte_bpe, language_id, mixing, queries, toxicity

SPACE = " \t\n\v\f\r"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    """The odd documents with a column named like an operator's own, labels for them, and pages."""
    path = str(tmp_path_factory.mktemp("tables"))
    odd.withColumn("label", F.lit("mine")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    urls = ["https://a.example.net/en/x?y", "http://example.net/enx", "x://EXAMPLE.com/de/", "http://example.org/fr/#", "http://myexample.com/de/", "none", None, "://net"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_by_id(job, spark, folder, **options):
    return {row["doc_id"]: row for row in job(spark, folder, **options).collect()}


@pytest.fixture(scope="module")
def texts(odd):
    return {row["doc_id"]: row["text"] or "" for row in odd.collect()}


def test_held_out_and_scores(spark, folder, texts):
    toxic, lang = rows_by_id(queries.toxicity_scores, spark, folder), rows_by_id(queries.document_languages, spark, folder)
    for i, text in texts.items():
        bucket = lambda n: crc32(str(i).encode()) % n if i is not None else None
        assert toxic[i]["held_out"] == (bucket(5) == 0) and 0 <= toxic[i]["score"] <= 1
        assert toxic[i]["predicted"] == (toxic[i]["score"] >= 0.5)
        assert lang[i]["held_out"] == (bucket(4) == 2) and (lang[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text)))


def test_line_quality_counts(spark, folder, texts):
    for i, row in rows_by_id(queries.line_quality_verdicts, spark, folder).items():
        words, lines = words_of(texts[i]), [line for line in texts[i].split("\n") if words_of(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set(windows)
        repeated = len({k + n for k, w in enumerate(windows) if w in often for n in range(5)})
        expected = (len(words), sum(map(len, words)), sum(map(texts[i].count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated)
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words)) and not (row["base_failed"] and row["kept"])


def test_simhash_bits(spark, folder, texts):
    for i, row in rows_by_id(queries.simhash_groups, spark, folder).items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), texts[i]))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0
        assert row["fingerprint"] == f"{bits:016x}"


def test_tokens(spark, folder, texts):
    path = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{path}/word_bpe_49k.json")
    with open(f"{path}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    counts = rows_by_id(queries.document_token_counts, spark, folder, tokenizers=path)
    digests = rows_by_id(queries.byte_tokens, spark, folder, tokenizers=path)
    for i, text in texts.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(counts[i])[1:] == (len(text.encode()), n, n > 2048)
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(digests[i])[1:] == (len(ids), sha256(ids.tobytes()).hexdigest(), sha256(text.encode()).hexdigest())


def test_edited_texts(spark, tmp_path):
    texts = {1: "abcdefghi", 2: "é" * 4, 5: None, 9: "xy", 12: "the cat sat on the mat " * 9}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = sorted(texts, reverse=True)
    for i, row in rows_by_id(queries.spot_signature_likeness, spark, str(tmp_path)).items():
        text, after = texts[i] or "", texts[ids[(ids.index(i) + 1) % len(ids)]] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row["near_edited"] == 1) == (row["fingerprint"] == row["edited_fingerprint"]) and 0 <= row["near_next"] <= 1


def test_shared_line_digests(spark, tmp_path):
    rows = [(i, f"Shared \n\nown {i}\nshared\t") for i in range(10)] + [(10, None), (11, "own 3")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for i, row in rows_by_id(queries.shared_line_removal, spark, str(tmp_path)).items():
        left = f"\nown {i}" if i < 10 else dict(rows)[i] or ""
        assert tuple(row)[1:] == ((4, 2) if i < 10 else (1, 0)) + (sha256(left.encode()).hexdigest(),)


def test_url_rules(spark, folder):
    rows = {row["page_id"]: tuple(row)[1:] for row in queries.url_verdicts(spark, folder).collect()}
    assert rows[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert rows[1] == ("example.net", "/enx", "net/", "block")
    assert rows[2] == ("example.com", "/de/", "example.com/de/", "block")
    assert rows[3] == ("example.org", "/fr/", "org/fr/", "allow")
    assert rows[4][:3] == ("myexample.com", "/de/", None) and rows[5][:3] == rows[6][:3] == ("", "", None)


def test_mix_comes_near_its_targets(spark, tmp_path):
    """Also for a source whose documents have no ids, and never more than three copies."""
    rows = [(None if i % 2 else i, "ab"[i % 2], " ".join(f"w{i}" for _ in range(1 + i % 7))) for i in range(4000)]
    rows += [(9000 + i, "a", "") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    mix = queries.source_mix(spark, str(tmp_path)).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.expr("taken / nullif(size, 0)")).alias("most"))
    for row in mix.collect():
        assert row["taken"] == pytest.approx(row["target"], abs=8) and row["most"] <= 3
    all_a = documents.where("source = 'a'")
    assert mixing.mixed_documents(all_a, weights=(1,), epochs=3).groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_toxicity_of_pairs(spark):
    """Made-up words that are toxic in two pairings only; no weights of single words can tell them apart."""
    pairs = [("foo", "bar", 1), ("baz", "qux", 1), ("foo", "qux", 0), ("baz", "bar", 0)]
    rows = [(i, f"{a} {b}", toxic) for i, (a, b, toxic) in enumerate(pairs * 60)] + [(1000 + i, "calm words", 0) for i in range(240)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(documents, documents.select("doc_id", "toxic"))
    scores = {row["text"]: row["score"] for row in model.score(documents, "text").distinct().collect()}
    assert {text for text, score in scores.items() if score >= 0.5} == {"foo bar", "baz qux"}


def test_pipeline_stages_take_effect(spark, tmp_path):
    rng = np.random.default_rng(4)
    prose = lambda words, n: " ".join(rng.choice(words.split(), n)) + "."
    english, german = "the cat sat on a mat and looked at our dog while it was raining", "der Hund und die Katze liegen auf dem Sofa weil es heute regnet"
    rows = [(i, prose(english if i % 2 else german, 40), "en" if i % 2 else "de", "ab"[i % 2], 1) for i in range(60)]
    rows += [(100, "".join(map(chr, rng.integers(48, 123, 400))), None, "a", 1)]  # made-up encoded data
    rows += [(200 + i, "All rights reserved by nobody.", "en", "a", 1) for i in range(12)]
    rows += [(300, rows[0][1], "de", "a", 1), (301, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    ids = lambda table: {row["doc_id"] for row in table.select("doc_id").collect()}
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert ids(known) == ids(docs) - {100, 301} and known.columns == docs.columns
    lines = corpus_pipeline.keep_lines_once(spark, known, "")
    assert ids(lines) == ids(known) - {201 + i for i in range(11)}
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, lines, "")) == ids(lines) - {300}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "source", "token_ids"] and ids(tokens) <= ids(lines) - {300}


def test_code_length_tells_prose_from_encoded_data():
    found = language_id.ContextTrees([], 1, np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 1, 0))).predict(b"abc")
    assert found == ("und", 0.0, 24.0)
