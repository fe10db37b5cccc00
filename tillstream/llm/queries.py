"""Jobs over the tables of a folder: each applies one text operator to a whole table.

Every job takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns one row for each document or page.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    boilerplate,
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    line_quality,
    merkle,
    mixing,
    simhash,
    spotsigs,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from tillstream.llm.frames import bucket_of
from tillstream.sources.tables import read_table


#: Sites that are blocked or allowed whatever their addresses look like.
SITE_RULES = [
    url_filter.UrlRule("net/", "block", site=True, rank=1),
    url_filter.UrlRule("example.net/en/", "allow", site=True, rank=1),
    url_filter.UrlRule("example.com/de/", "block", site=True, rank=1),
    url_filter.UrlRule("org/fr/", "allow", site=True, rank=1),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of them is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = bucket_of(F.col("doc_id"), 5, keep=0)
    model = toxicity.train(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = model.score(documents, "doc_id").withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document line by line; texts with few or many repeated words fail outright.

    Lines that recur as page furniture across the documents count as boilerplate.
    """
    documents = read_table(spark, folder, "documents")
    furniture = boilerplate.recurring_lines(documents)
    judged = documents.select("doc_id", line_quality.line_quality(F.col("text"), furniture=furniture).alias("quality"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = F.expr("quality.n_words < 10 or 100 * quality.n_repeat_words > 20 * quality.n_words")
    kept = ~failed & line_quality.is_kept(F.col("quality"))
    return judged.select("doc_id", *(f"quality.{name}" for name in counts), failed.alias("base_failed"), kept.alias("kept"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by SimHash over three-word shingles, at most two bits apart."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = bucket_of(F.col("doc_id"), 4, keep=2)
    trees = language_id.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predicted_language(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of every document and mark those over 2,048."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    documents = read_table(spark, folder, "documents")
    counted = documents.select("doc_id", size.alias("n_bytes"), token_counts.token_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop all lines that ten or more documents share; the digest of what each document keeps."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped", F.sha2(F.col("cleaned.text"), 256).alias("kept_sha256"))


def spot_signature_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and see how alike an edited text and the next document are.

    The edit puts the start of the next document in place of the last third of the text.
    """
    signatures = spotsigs.signatures(F.col("text")).alias("signatures")
    pairs = spotsigs.with_next(read_table(spark, folder, "documents"), signatures)
    edited = F.expr("concat(left(text, n_chars - n_chars div 3), left(next.text, n_chars div 3))")
    pairs = pairs.withColumn("n_chars", F.char_length("text")).withColumn("edited", edited.cast("string"))
    pairs = pairs.withColumn("edited_signatures", spotsigs.signatures(F.col("edited")))
    return pairs.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.digest(F.col("signatures")).alias("fingerprint"),
        spotsigs.digest(F.col("edited_signatures")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spotsigs.likeness(F.col("signatures"), F.col("next.signatures")).alias("near_next"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2, 1 in turn, in at most three epochs; the words taken of each."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: site rules first, then patterns of unwanted addresses."""
    pages = read_table(spark, folder, "pages").select("page_id", url_filter.host(F.col("url")).alias("host"), url_filter.path(F.col("url")).alias("path"))
    addressed = pages.withColumn("address", F.concat("host", "path"))
    index = url_filter.rule_index(addressed, [*SITE_RULES, *url_filter.UNWANTED])
    judged = addressed.withColumn("best", url_filter.best_rule(F.col("address"), index))
    rule = F.when(F.col("best.rank") == 1, F.col("best.pattern"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into byte-level BPE tokens and decode them; the digests of both."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    digests = byte_bpe.round_trip_digests(F.col("text"), ranks).alias("digests")
    return read_table(spark, folder, "documents").select("doc_id", digests).select("doc_id", "digests.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that are equal but for the kind and amount of white space; which row of each group stays."""
    text = exact_dedup.single_spaced(F.col("text"))
    groups = exact_dedup.exact_groups(read_table(spark, folder, "documents"), text, "doc_id", F.sha2(text, 256).alias("text_sha256"))
    return groups.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, and how well they are whitened.

    Embeddings are rounded down to whole 64ths. Rows with a null or an entry
    that is no finite number are left out, and so are vectors of another length
    than most.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    rows = read_table(spark, folder, "embeddings").where(F.forall("embedding", finite)).select("vec_id", whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (lengths["length"] if lengths else 0))
    model = whitening.fit(rows, components=16)
    columns = "vec_id, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns.replace("vec_id", "vec_id long"))
    explained = F.array(*map(F.lit, (model.variances / model.total).tolist()))
    found = rows.select("vec_id", model.deviation(F.col("x")).alias("deviation"), F.posexplode(model.whitened(F.col("x"))).alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle tree over all documents by source, and a check of every row against its root.

    To show that the check works, it is run on altered rows for a fifth of the
    documents: their texts in lower case.
    """
    documents = read_table(spark, folder, "documents")
    digest = lambda text: merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(bucket_of(F.col("doc_id"), 5, keep=0), digest(lowered))
    leaves = documents.select(F.col("source").alias("tree"), "doc_id", digest(F.col("text")).alias("leaf"), F.struct("doc_id", altered.alias("altered")).alias("row"))
    proofs = merkle.manifest(leaves, "doc_id")
    proofs = proofs.withColumn("folded_root", merkle.folded(F.coalesce("row.altered", "leaf"), F.col("path")))
    return proofs.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
