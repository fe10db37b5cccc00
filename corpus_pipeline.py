"""Turn a table of documents into a tokenized training mix, one stage after the other.

Each stage takes the session, the documents and the folder of the input
tables, and returns a table. ``run`` writes each result to the shared
checkpoint folder and reads it again for the next stage, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import byte_bpe, language_id, line_dedup, mixing, simhash
from tillstream.llm.queries import tokenizer_file
from tillstream.sources import storage
from tillstream.sources.tables import read_table


def in_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python two megabytes at a time: a worker keeps the memory that its largest batch once took."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach: keys, encoded data, foreign prose, texts without a letter."""
    in_small_batches(spark)
    found = docs.select(F.struct("*").alias("row"), language_id.predicted_language(F.col("text"), language_id.train(docs)).alias("found"))
    return found.where(language_id.is_in_language(F.col("found"), F.col("row.text"))).select("row.*")


def keep_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of a line that ten or more documents share, keep only the first occurrence in the corpus.

    Documents left without a word by that go too.
    """
    in_small_batches(spark)
    cleaned = line_dedup.drop_shared_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"), min_documents=10, keep_first=True)
    text, size = F.col("cleaned.text"), F.char_length("cleaned.text").cast(docs.schema["n_chars"].dataType)
    has_words = (F.col("cleaned.n_dropped") == 0) | (F.btrim(text, F.lit(" \t\n\v\f\r")) != "")
    return cleaned.where(has_words).select(F.col("row").withField("text", text).withField("n_chars", size).alias("row")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: the one with the smallest id, if any has one."""
    in_small_batches(spark)
    return simhash.one_of_each_group(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice is there twice."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), epochs=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    in_small_batches(spark)
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", keep_lines_once),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's table."""
    docs, work = read_table(spark, sf_dir, "documents"), storage.work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
