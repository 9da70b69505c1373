"""What text classifiers share: labelled texts to train on, and scoring whole tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwork.llm.words import slices

#: Most texts of each label that a classifier is trained on.
SAMPLE_ROWS = 3000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text",
                   rows: int = SAMPLE_ROWS) -> tuple[pa.Array, np.ndarray]:
    """Up to ``rows`` texts of label 0 and of label 1 in a repeatable random order, and their labels.

    The ids are drawn from ``labels`` alone, so that ``docs`` is read once and joined to a bounded table.
    """
    marked = labels.select(F.col(id_col).alias("labelled_id"), F.col(label).alias("label"))
    drawn = [marked.where(F.col("label") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows) for value in (0, 1)]
    drawn = F.broadcast(drawn[0].union(drawn[1]))
    found = docs.join(drawn, docs[id_col] == drawn["labelled_id"]).select(
        F.xxhash64(drawn["labelled_id"]).alias("turn"), docs[text_col].alias("text"), drawn["label"].cast("int").alias("label")).toArrow()
    found = found.sort_by([("turn", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = found["text"].combine_chunks() if len(found) else pa.array([], pa.string())
    return texts, found["label"].to_numpy().astype(np.float32)


def score_column(docs: DataFrame, classifier, text_col: str = "text") -> Column:
    """A column of ``docs`` with the score, 0 to 1, of each whole text.

    ``classifier.logits`` takes an Arrow array of texts; the classifier is sent to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logits = np.concatenate([[], *(shared.value.logits(texts[a:b]) for a, b in slices(texts))])
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())
    return score(docs[text_col])
