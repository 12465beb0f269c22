"""A text quality classifier based on two compression dictionaries.

One zstandard dictionary is trained on good texts and one on bad texts. A text's *margin* is how
many bytes the good dictionary saves over the bad one, per byte of text. A logistic regression,
fitted on out-of-fold margins, converts the margin into the probability of good quality.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwork.llm.documents import text_or_empty
from mendwork.operators.joins import union_all, semi_join
from mendwork.sources.scratch import materialize_with_metrics

THRESHOLD = 0.3

# Per-class limits on the training sample.
SAMPLE_ROWS = 2_000
SAMPLE_BYTES = 8 << 20

_DICTIONARY_BYTES = 110 << 10
_COMPRESSION_LEVEL = 3
_FOLDS = 3
_RIDGE_PENALTY = 0.05

# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
_BLOCK_BYTES = 1024

# Smooth margins with a prior of this many bytes of average text, so short texts stay near the mean.
_PRIOR_BYTES = 128


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for bad and good text, and parameters that map margin to probability."""

    dictionaries: tuple[bytes, bytes]
    usual_margin: float
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good.

        Null or empty text is scored using the mean margin, `usual_margin`.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            savings = _compute_savings(
                self.dictionaries, (text.as_py() or b"" for text in texts)
            )
            margins = _compute_margins(savings, self.usual_margin)
            return pa.array(_logistic(self.slope * margins + self.intercept))

        return F.arrow_udf(score_batch, "double")(text.cast("binary"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Each class is sampled by hash, up to `sample_rows` ids and `sample_bytes` of untruncated text.
    Null ids, null labels, ids with conflicting labels and ids missing from `docs` are ignored,
    and duplicates count once. If either class has fewer than three texts, the model predicts the
    smoothed proportion of good labels for every text.
    """
    quality = F.col("quality")
    valid_labels, counts = materialize_with_metrics(
        semi_join(
            labels.select("doc_id", "quality").filter(quality.isin(0, 1)),
            docs,
            ["doc_id"],
        )
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("quality"))
        .filter(quality.isin(0, 1)),
        bad=F.count_if(quality == 0),
        good=F.count_if(quality == 1),
    )
    samples = _sample_texts(docs, valid_labels, sample_rows, sample_bytes)
    prior_log_odds = float(np.log((counts["good"] + 1) / (counts["bad"] + 1)))
    if min(map(len, samples)) < _FOLDS:
        return QualityModel((b"", b""), 0.0, 0.0, prior_log_odds)

    bad_savings, good_savings = _compute_out_of_fold_savings(samples)
    saved_bytes, total_bytes = counts["bad"] * bad_savings.mean(axis=0) + counts[
        "good"
    ] * good_savings.mean(axis=0)
    mean_margin = float(saved_bytes / max(total_bytes, 1))
    slope, intercept = _fit_logistic_regression(
        _compute_margins(bad_savings, mean_margin),
        _compute_margins(good_savings, mean_margin),
    )
    # The classes were sampled at different rates, which shifts the log-odds by a constant.
    intercept += prior_log_odds - float(
        np.log((len(good_savings) + 1) / (len(bad_savings) + 1))
    )
    return QualityModel(
        (_train_dictionary(samples[0]), _train_dictionary(samples[1])),
        mean_margin,
        slope,
        intercept,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least `threshold`, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def _sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[list[bytes]]:
    """Collect the bad and good samples, each in an order that is independent of partitioning."""
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = union_all(
        labels.filter(F.col("quality") == label).orderBy(*sort_keys).limit(max_rows)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("quality").orderBy(*sort_keys)
    )
    sample = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.length("text") <= max_bytes // _FOLDS)
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .withColumn("spent", cumulative_bytes)
        .filter(F.col("spent") <= max_bytes)
        .collect()
    )
    sample.sort(key=lambda row: (row.spent, row.doc_id))
    return [
        [bytes(row.text) for row in sample if row.quality == label] for label in (0, 1)
    ]


def _split_blocks(text: bytes) -> Iterator[bytes]:
    count = -(-len(text) // _BLOCK_BYTES)
    return (
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, or concatenate the texts if they fit the dictionary size."""
    if sum(map(len, texts)) <= _DICTIONARY_BYTES:
        return b"".join(texts)
    blocks = [block for text in texts for block in _split_blocks(text)]
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _compute_savings(
    dictionaries: Iterable[bytes], texts: Iterable[bytes]
) -> np.ndarray:
    """Return (bytes saved by the good dictionary over the bad one, text length) for each text."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    rows = [
        (
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_blocks(text)
            ),
            len(text),
        )
        for text in texts
    ]
    return np.array(rows, float).reshape(-1, 2)


def _compute_out_of_fold_savings(
    samples: Sequence[Sequence[bytes]],
) -> list[np.ndarray]:
    """Compute each sampled text's savings using dictionaries trained on the other folds."""
    fold_savings = []
    for fold in range(_FOLDS):
        dictionaries = [
            _train_dictionary(
                [text for n, text in enumerate(texts) if n % _FOLDS != fold]
            )
            for texts in samples
        ]
        fold_savings.append(
            [_compute_savings(dictionaries, texts[fold::_FOLDS]) for texts in samples]
        )
    return [np.concatenate(class_savings) for class_savings in zip(*fold_savings)]


def _compute_margins(savings: np.ndarray, mean_margin: float) -> np.ndarray:
    return (savings[:, 0] + mean_margin * _PRIOR_BYTES) / (savings[:, 1] + _PRIOR_BYTES)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    bad_margins: np.ndarray, good_margins: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept, with L2 regularization in case the classes are separable."""
    margins = np.concatenate([bad_margins, good_margins])
    targets = np.repeat([0, 1], [len(bad_margins), len(good_margins)])
    features = np.column_stack([margins, np.ones(len(margins))])
    ridge = np.diag([_RIDGE_PENALTY * margins.var(), 0])
    weights = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(features @ weights)
        gradient = features.T @ (targets - predicted) - ridge @ weights
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        # Take half a Newton step, since a full step can overshoot when the classes barely overlap.
        weights += np.linalg.lstsq(hessian, gradient)[0] / 2
    return float(weights[0]), float(weights[1])
