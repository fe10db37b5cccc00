"""Toxicity scores from a factorization machine over hashed terms.

A linear model weighs each term alone. A factorization machine also learns a
vector for each term and adds the products of the vectors of all terms that
occur together, so that an insult next to a mention of a group can weigh more
than the two apart (Rendle, "Factorization Machines", 2010).

Terms are words and their stems (first letters, which stand for all endings),
hashed into a fixed number of columns. The machine is trained on the columns
whose presence tells the labels apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import checkpointed, draw, share_for

_COLUMNS = 1 << 18


def terms(text: Column, stems: tuple[int, ...] = (4, 5)) -> Column:
    """Lower-cased runs of letters and, marked by their length, the first letters of longer ones."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    stem = lambda n: F.transform(F.filter(words, lambda w: F.char_length(w) > n), lambda w: F.concat(F.lit(str(n)), F.left(w, F.lit(n))))
    return F.concat(words, *map(stem, stems))


def hashed(documents: DataFrame) -> DataFrame:
    """Add ``hashed``, the vector of the text's terms."""
    frame = documents.withColumn("terms", terms(F.col("text")))
    return HashingTF(numFeatures=_COLUMNS, binary=True, inputCol="terms", outputCol="hashed").transform(frame).drop("terms")


def telling_columns(labelled: DataFrame, most: int = 2000, least_chi: float = 10.0) -> list[int]:
    """The hashed columns with the largest chi-squared statistics against ``label``."""
    rows = labelled.groupBy("label").agg(F.count("*").alias("n"), Summarizer.mean(F.col("hashed")).alias("share")).collect()
    if len(rows) < 2:
        return []
    n = np.array([row["n"] for row in rows], float)[:, None]
    share = np.array([row["share"].toArray() for row in rows])
    overall = (n * share).sum(0) / n.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = np.nan_to_num((n * (share - overall) ** 2).sum(0) / (overall * (1 - overall)))
    return sorted(int(i) for i in np.argsort(-chi, kind="stable")[:most] if chi[i] > least_chi)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained machine and the hashed columns it reads; without a machine all scores are 0."""

    columns: list[int]
    machine: FMClassificationModel | None

    def score(self, documents: DataFrame, *kept: str) -> DataFrame:
        """``kept`` columns and the ``score`` of each whole text, 0 to 1; a null text counts as empty."""
        if self.machine is None:
            return documents.select(*kept, F.lit(0.0).alias("score"))
        features = _sliced(hashed(documents.select(F.struct(*kept).alias("kept"), "text")), self.columns)
        scored = self.machine.transform(features.select("kept", "features"))
        return scored.select("kept.*", vector_to_array("probability")[1].alias("score"))


def train(documents: DataFrame, labels: DataFrame, rows: int = 20_000, factors: int = 4, seed: int = 7) -> ToxicityModel:
    """Learn from at most ``rows`` documents that ``labels`` (doc_id, toxic 0 or 1) covers.

    The sample is the labelled ids with the smallest hashes, the same in every
    run. Without examples of both labels there is no machine.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label"))
    near = known.where(draw("doc_id") <= share_for(rows, known.count()))  # few enough to be ranked in one task
    sample = near.orderBy(draw("doc_id"), "doc_id", "label").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    examples = checkpointed(hashed(texts).select("label", "hashed"))
    columns = telling_columns(examples)
    if not columns:
        return ToxicityModel([], None)
    machine = FMClassifier(factorSize=factors, maxIter=100, stepSize=0.05, regParam=1e-3, initStd=0.05, seed=seed)
    return ToxicityModel(columns, machine.fit(_sliced(examples, columns).select("label", "features").coalesce(8)))


def _sliced(frame: DataFrame, columns: list[int]) -> DataFrame:
    return VectorSlicer(inputCol="hashed", outputCol="features", indices=columns).transform(frame)
