"""Train the toxicity classifier on a bounded sample and use it to score a full corpus."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from streamgauge.llm.corpus import sample_by_id_hash, sanitized_text
from streamgauge.llm.tasks import make_text_udf, text_slices
from streamgauge.llm.toxicity_model import ModelSettings, ToxicityModel
from streamgauge.llm.words import Words, xxh64
from streamgauge.sources.tables import union_all

_SKETCH_SIZE = 8
_OVERSIZED_FRACTION = 1 / 16


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ModelSettings = ModelSettings(),
    *,
    max_examples: int = 3000,
    max_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train on the output of :func:`sample_training_examples`, using only the text for features.

    Exact and near duplicates are dropped so that the words of a heavily duplicated text do not
    appear predictive of its label.
    """
    sample = sample_training_examples(docs, labels, max_examples, max_bytes).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("toxic", "before", "doc_id")]
    )
    sample = sample.filter(
        _is_novel(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    )
    return ToxicityModel(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return a bounded sample of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    For each class, whole documents are sampled by id hash until there are ``max_examples`` or the
    cumulative size of the preceding ones (``before``) reaches ``max_bytes``. Oversized texts sort
    last so they do not displace others. Texts larger than ``max_bytes`` are excluded, so each class
    totals less than ``2 * max_bytes``. Null ids, null labels and labels without a matching document
    are ignored. An id with both labels is treated as toxic.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    matched_labels_df = doc_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    class_dfs = (matched_labels_df.filter(col("toxic") == label) for label in (0, 1))
    sampled_labels_df = union_all(
        sample_by_id_hash(class_df, max_examples) for class_df in class_dfs
    )
    examples_df = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    text_bytes = octet_length("text")
    sort_keys = [
        text_bytes > max_bytes * _OVERSIZED_FRACTION,
        xxhash64("doc_id"),
        "doc_id",
    ]
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy(*sort_keys))
        - text_bytes
    )
    return (
        examples_df.filter(text_bytes <= max_bytes)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("before", preceding_bytes)
        .filter(col("before") < max_bytes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1: the maximum over overlapping windows covering the whole text.

    Null, empty and blank texts score 0. Rows are scored independently, without a shuffle, so ids
    and duplicate rows have no effect. Columns other than ``score`` are preserved. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return docs.withColumn("score", score_udf(sanitized_text()))


def _is_novel(texts: pa.Array, labels: np.ndarray) -> pa.Array:
    """Flag texts whose bottom-k sketch of bigram hashes is at least half unseen in their class."""
    novel_mask, seen_by_label = [], (set(), set())
    for row_slice in text_slices(texts):
        words = Words.of(texts[row_slice])
        vocabulary, word_ids = words.distinct()
        word_hashes = xxh64(vocabulary)[word_ids]
        for label, (start, end) in zip(labels[row_slice], pairwise(words.offsets)):
            doc_word_hashes = word_hashes[start:end]
            sketch = set(
                np.sort(3 * doc_word_hashes + np.roll(doc_word_hashes, 1))[
                    :_SKETCH_SIZE
                ].tolist()
            )
            novel_mask.append(2 * len(sketch - seen_by_label[label]) >= len(sketch))
            seen_by_label[label].update(sketch)
    return pa.array(novel_mask, pa.bool_())
