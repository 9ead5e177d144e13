"""Score texts for toxicity with a sparse logistic regression.

The features are hashed unigrams, bigrams and skip-grams. The model is trained with FTRL-proximal
(McMahan et al., "Ad click prediction: a view from the trenches", 2013), which uses per-coordinate
learning rates. L1 regularization keeps most weights at exactly zero, so the model is small enough
to broadcast and scoring needs no shuffle. As in that paper, features must pass an inclusion test
before they are added to the model.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, pmod, xxhash64

from stockweave.llm import arrays
from stockweave.llm.corpus import sample_labeled_docs, text_or_empty, unique_column_name
from stockweave.llm.word_hashes import hash_grams, hash_words, split_batches
from stockweave.sources.scratch import materialize, scratch_scope

# Word offsets for unigrams, bigrams, and skip-grams that skip one or two words.
_GRAM_OFFSETS = [(0,), (0, 1), (0, 2), (0, 3)]
# The first features indicate that a text has at least 0 (the intercept), 1, 4, 16, ... words.
_LENGTH_BIN_EDGES = np.append(0, 4 ** np.arange(10))
_PASSAGE_WORDS = 1_000
_MIN_ODDS_RATIO = 4
_MAX_FEATURES = 1 << 20
_FILTER_BITS = 22


class FtrlConfig(NamedTuple):
    """FTRL-proximal hyperparameters. The learning rate is ``alpha / (beta + gradient norm)``.

    Each epoch masks a ``dropout`` fraction of an example's features, so that a toxic word becomes
    predictive on its own and not only together with the words it co-occurs with.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 10
    dropout: float = 0.5


@dataclass(frozen=True)
class Vocabulary:
    """Sorted feature hashes. Their feature indices start after the length features."""

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(_LENGTH_BIN_EDGES) + len(self.hashes)

    @cached_property
    def _filter(self) -> np.ndarray:
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[self.hashes % np.uint64(len(occupied))] = True
        return occupied

    def find(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs as two arrays."""
        pairs = [np.nonzero(np.diff(bounds)[:, None] >= _LENGTH_BIN_EDGES)]
        for rows, grams in _iter_gram_hashes(words, bounds):
            candidates = np.flatnonzero(
                self._filter[grams.view(np.int64) & (len(self._filter) - 1)]
            )
            positions = np.searchsorted(self.hashes, grams[candidates]) % max(
                len(self.hashes), 1
            )
            in_vocabulary = self.hashes[positions] == grams[candidates]
            pairs.append(
                (
                    rows[candidates[in_vocabulary]],
                    len(_LENGTH_BIN_EDGES) + positions[in_vocabulary],
                )
            )
        pair_keys = np.sort(
            np.concatenate([rows * len(self) + features for rows, features in pairs])
        )
        return np.divmod(pair_keys[arrays.find_run_bounds(pair_keys)[:-1]], len(self))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per vocabulary feature."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic.

        Long texts are split into passages and take the maximum passage score, so that weak signals
        do not accumulate into a false positive.
        """
        words, bounds = _words(texts)
        passage_counts = 1 + np.diff(bounds) // _PASSAGE_WORDS
        text_idx = arrays.segment_ids(passage_counts)
        stride = -(-np.diff(bounds) // passage_counts)
        starts = (
            bounds[text_idx]
            + arrays.concat_ranges(0, passage_counts) * stride[text_idx]
        )
        lengths = np.clip(
            bounds[text_idx + 1] - starts, 0, stride[text_idx] + _GRAM_OFFSETS[-1][-1]
        )
        passages = words[
            arrays.concat_ranges(starts, lengths)
        ], arrays.lengths_to_bounds(lengths)
        rows, features = self.vocabulary.find(*passages)
        margins = np.bincount(rows, self.weights[features])
        return _sigmoid(
            np.maximum.reduceat(margins, arrays.lengths_to_bounds(passage_counts)[:-1])
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    examples_per_task: int = 10_000,
    min_evidence: float = 4.0,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on the ``docs`` labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are used, sampled by a hash of the id. Null labels are ignored,
    identical texts are deduplicated, and a text or id with conflicting labels is treated as toxic.
    With no training examples, every text scores 0.5.

    A feature is selected if it at least quadruples the odds of toxicity with a log-likelihood ratio
    of at least ``min_evidence``. Only the 2**20 most frequent features in toxic examples are
    tested. Shards of about ``examples_per_task`` examples are trained in parallel, and their
    weights are averaged.
    """
    spark = docs.sparkSession
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id").max("toxic")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with scratch_scope(spark):
        examples = materialize(
            sample_labeled_docs(texts, doc_labels.toDF("doc_id", "toxic"), max_examples)
            .groupBy("text")
            .agg(F.max(col("toxic") == 1).alias("toxic"))
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        n_toxic = class_counts.get(True, 0)
        n_clean = class_counts.get(False, 0)
        vocabulary, evidence = _select_features(
            examples, (n_toxic + 0.5) / (n_toxic + n_clean + 1), min_evidence
        )
        n_shards = 1 + (n_toxic + n_clean) // examples_per_task
        encoded = examples.withColumn("draw", xxhash64("text")).mapInArrow(
            partial(
                _encode_examples, hashes=spark.sparkContext.broadcast(vocabulary.hashes)
            ),
            "toxic boolean, draw long, features binary",
        )
        evidence_broadcast = spark.sparkContext.broadcast(evidence)
        averaged_weights = (
            encoded.withColumn("shard", pmod("draw", n_shards).cast("int"))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _train_ftrl(shard, evidence_broadcast.value, ftrl),
                "feature long, weight double",
            )
            .groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(len(vocabulary))
    weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    length_weights, gram_weights = np.split(weights, [len(_LENGTH_BIN_EDGES)])
    is_nonzero = gram_weights != 0
    return ToxicityModel(
        Vocabulary(vocabulary.hashes[is_nonzero]),
        np.append(length_weights, gram_weights[is_nonzero]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on each row's full text.

    Null and empty texts are scored by the intercept alone, and duplicate rows get the same score.
    An existing ``score`` column is replaced; all other columns pass through.
    """
    return docs.withColumn("score", _toxicity_score(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows scoring below ``threshold``, preserving all columns, including any ``score``."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, _toxicity_score(docs, model))
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    # Broadcast plain arrays, which executors can unpickle without this package installed.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary.hashes, model.weights)
    )

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        hashes, weights = model_broadcast.value
        local_model = ToxicityModel(Vocabulary(hashes), weights)
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(local_model.score(batch[0]) for batch in batches)])
        )

    return toxicity(text_or_empty())


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return hash_words(normalized, string.whitespace + string.punctuation)[:2]


def _iter_gram_hashes(
    words: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram pattern, yield the text index and hash of every occurrence."""
    rows = arrays.segment_ids(np.diff(bounds))
    remaining_words = bounds[1:][rows] - np.arange(len(words))
    for offsets in _GRAM_OFFSETS:
        in_bounds = remaining_words > offsets[-1]
        yield rows[in_bounds], hash_grams(words, offsets)[in_bounds]


def _select_features(
    examples: DataFrame, toxic_rate: float, min_evidence: float
) -> tuple[Vocabulary, np.ndarray]:
    """Return the selected features and the evidence (log-likelihood ratio) for each."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for rows, grams in _iter_gram_hashes(*_words(batch["text"])):
                distinct, _ = arrays.sort_unique_segments(
                    grams, arrays.find_run_bounds(rows)
                )
                hashes, counts = np.unique(distinct.view(np.int64), return_counts=True)
                yield pa.record_batch({"hash": hashes, "texts": counts})

    toxic_doc_freqs = (
        examples.filter("toxic")
        .mapInArrow(count_grams, "hash long, texts long")
        .groupBy("hash")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") * -np.log(toxic_rate) >= min_evidence)
        .orderBy(desc("texts"), "hash")
        .limit(_MAX_FEATURES)
        .toArrow()
    )
    hashes = toxic_doc_freqs["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    candidates_broadcast = examples.sparkSession.sparkContext.broadcast(hashes[order])

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(candidates_broadcast.value)
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in split_batches(batches):
            np.add.at(counts, vocabulary.find(*_words(batch["text"]))[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    clean_doc_freqs = examples.filter(~col("toxic")).mapInArrow(
        count_features, "feature long, texts long"
    )
    features, counts = clean_doc_freqs.groupBy("feature").sum("texts").toArrow().columns
    clean_counts = np.bincount(
        features.to_numpy(), counts.to_numpy(), len(_LENGTH_BIN_EDGES) + len(hashes)
    )
    clean_counts = clean_counts[len(_LENGTH_BIN_EDGES) :]
    toxic_counts = toxic_doc_freqs["texts"].to_numpy()[order]
    evidence = _compute_feature_evidence(toxic_counts, clean_counts, toxic_rate)
    return (
        Vocabulary(hashes[order][evidence >= min_evidence]),
        evidence[evidence >= min_evidence],
    )


def _compute_feature_evidence(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    expected = (toxic_counts + clean_counts) * toxic_rate, (
        toxic_counts + clean_counts
    ) * (1 - toxic_rate)
    llr = sum(
        n * np.log(np.maximum(n, 1) / e)
        for n, e in zip((toxic_counts, clean_counts), expected)
    )
    return np.where(
        toxic_counts * (1 - toxic_rate) >= _MIN_ODDS_RATIO * clean_counts * toxic_rate,
        llr,
        0,
    )


def _encode_examples(
    batches: Iterator[pa.RecordBatch], hashes: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(hashes.value)
    for batch in split_batches(batches):
        rows, features = vocabulary.find(*_words(batch["text"]))
        blobs = arrays.to_blobs(features.astype(np.int32), arrays.find_run_bounds(rows))
        yield batch.drop_columns("text").append_column("features", blobs)


def _train_ftrl(examples: pa.Table, evidence: np.ndarray, ftrl: FtrlConfig) -> pa.Table:
    """Run FTRL-proximal on binary features and return the nonzero weights."""
    examples = examples.sort_by("draw")
    features, bounds = arrays.from_blobs(examples["features"], np.int32)
    samples = list(zip(np.split(features, bounds[1:-1]), examples["toxic"].to_pylist()))
    # Correct for multiple comparisons: chance-level evidence grows with the number of features,
    # so features below that level get a higher L1 penalty.
    l1_scale = np.maximum((np.log1p(len(evidence)) + 2) / evidence, 1) ** 2
    l1 = ftrl.l1 * np.append(np.ones(len(_LENGTH_BIN_EDGES)), l1_scale)
    evidence = np.append(np.zeros(len(_LENGTH_BIN_EDGES)), evidence)
    z = np.zeros(len(l1))
    grad_sq_sum = np.zeros(len(l1))

    def compute_weights(idx: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z[idx]) * np.maximum(np.abs(z[idx]) - l1[idx], 0)
        return -soft_thresholded / (
            (ftrl.beta + np.sqrt(grad_sq_sum[idx])) / ftrl.alpha + ftrl.l2
        )

    rng = np.random.default_rng(0)
    for feature_ids, label in samples * ftrl.epochs:
        draws = rng.random(len(feature_ids))
        keep_mask = (feature_ids < len(_LENGTH_BIN_EDGES)) | (draws >= ftrl.dropout)
        # Always keep one feature, favoring high evidence. If dropout masked every informative
        # feature, the model would fit noise.
        keep_mask[np.argmax(evidence[feature_ids] * draws)] = True
        idx = feature_ids[keep_mask]
        weights = compute_weights(idx)
        old_sq_sum = grad_sq_sum[idx]
        gradient = _sigmoid(weights.sum()) - label
        grad_sq_sum[idx] = new_sq_sum = old_sq_sum + gradient**2
        z[idx] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / ftrl.alpha * weights
        )

    final_weights = compute_weights(np.arange(len(l1)))
    return pa.table(
        {
            "feature": np.flatnonzero(final_weights),
            "weight": final_weights[final_weights != 0],
        }
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
