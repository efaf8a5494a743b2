"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). It uses
per-coordinate learning rates, and L1 regularization keeps most weights at exactly zero, so the model is
small enough to broadcast.

During training, features are scaled by their log count ratio (Wang and Manning, "Baselines and Bigrams", ACL 2012).
This lets a rare insult exceed the L1 threshold, while a common word that appears in a few toxic texts does not.
Features unlikely to exceed the threshold are screened out before training (Tibshirani et al., "Strong Rules", 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    binary_array,
    lengths_to_offsets,
    get_string_buffers,
    enumerate_runs,
    find_run_offsets,
    slice_by_weight,
    iter_text_chunks,
)
from postpulse.llm.buckets import pack_buckets
from postpulse.llm.corpus import (
    passthrough_struct,
    deduplicate_by_key,
    text_or_empty,
    workspace,
)
from postpulse.sources.tables import repartition_if_small

MAX_EXAMPLES = 50_000

# Words hash to the lower half of the 2^22 coordinates and word pairs to the upper half, so a model is at most 16 MB.
_HALF_BITS = 21
_N_COORDINATES = 2 << _HALF_BITS
_BIAS = _N_COORDINATES

# Bigrams and 1-skip bigrams.
_PAIR_DISTANCES = (1, 2)

# Pairs far outnumber words and are mostly noise, so downweight them to require more evidence for a non-zero weight.
_PAIR_VALUE = 0.25

_TEXT_BYTES_PER_LEARNER = 12 << 20
_BYTES_PER_CHUNK = 2 << 20
_FEATURES_PER_CHUNK = 4 << 20
_COORDINATES_PER_BUCKET = 1 << 16

_EXAMPLE_SCHEMA = "draw LONG, toxic BOOLEAN, size LONG, features BINARY"
_LEARNER_UPDATE_SCHEMA = "index LONG, absorbed DOUBLE, squares DOUBLE, weight DOUBLE"

# Non-alphanumeric ASCII characters are word separators.
_SEPARATOR_TRANSLATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    `toxic_weight` is the class weight for toxic examples, the minority class. Each epoch drops a `dropout` fraction
    of an example's features, so that short texts need no more insults than long ones to be flagged.
    `smoothing` is added to both counts of the log count ratio to limit the effect of low counts.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 16.0
    l2: float = 0.0
    epochs: int = 8
    toxic_weight: float = 3.0
    dropout: float = 0.2
    smoothing: float = 10.0

    def inertia(self, n: np.ndarray) -> np.ndarray:
        """Return the inverse learning rate plus the L2 penalty, given the sum of squared gradients `n`."""
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2

    def absorbed(self, z: np.ndarray) -> np.ndarray:
        """Clip the accumulated gradients `z` to [-l1, l1], giving the part that L1 soft-thresholding removes."""
        return np.minimum(np.maximum(z, -self.l1), self.l1)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (self.absorbed(z) - z) / self.inertia(n)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model, stored as non-zero weights and their coordinates."""

    coordinates: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights: DataFrame) -> "ToxicityModel":
        table = weights.select("coordinate", "weight").toArrow().sort_by("coordinate")
        return cls(
            table["coordinate"].to_numpy().astype(np.int32),
            table["weight"].to_numpy().astype(np.float32),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame so it can be saved as a table."""
        return spark.createDataFrame(
            pa.table({"coordinate": self.coordinates, "weight": self.weights})
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with a `score` from 0 to 1, overwriting any existing `score`. Other columns pass through.

        Each row is scored independently, using only its full text. Null or empty text gets the bias-only score.
        Empty input returns an empty DataFrame.
        """
        model = docs.sparkSession.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )
        input_df = repartition_if_small(
            docs.select(
                passthrough_struct(docs, "text", "score").alias("row"),
                text_or_empty().alias("text"),
            )
        )
        schema = StructType([input_df.schema["row"]]).add("score", "double")
        return input_df.mapInArrow(partial(_score_rows, model), schema).select(
            "row.*", "score"
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    learner: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (0 or 1) on up to `max_examples` labelled documents, sampled by hash.

    Examples are split into bounded-size partitions, each trained by its own learner in parallel. Learners share global
    feature counts and their states are merged after each epoch, so evidence accumulates across partitions.

    Null labels and labels with no matching document are ignored and do not count toward `max_examples`. If a `doc_id`
    has several labels, the maximum is used. Null text is treated as empty, texts are never truncated, and features are
    binary. Duplicate ids in `docs` keep the maximum text. With no examples, every score is 0.5.
    """
    valid_labels = labels.filter(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    with workspace(docs.sparkSession) as save:
        labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(save(sample)), "doc_id"
        )
        train_df = deduplicate_by_key(labelled_df).select(
            F.xxhash64("doc_id", F.lit(2)).alias("draw"), "toxic", "text"
        )
        examples = save(train_df.mapInArrow(_add_features, _EXAMPLE_SCHEMA))
        class_stats = examples.groupBy("toxic").agg(
            F.count("*"), F.sum(F.length("features")) / 4, F.sum("size")
        )
        totals = np.zeros((2, 3))
        for toxic, *sums in class_stats.collect():
            totals[int(toxic)] = sums
        n_examples, n_features, n_bytes = totals.T
        coordinates, scales = _select_features(
            examples, learner, n_examples, n_features
        )

        n_learners = max(1, math.ceil(n_bytes.sum() / _TEXT_BYTES_PER_LEARNER))
        reindexed_df = save(
            examples.mapInArrow(
                partial(_reindex_features, coordinates), _EXAMPLE_SCHEMA
            )
        )
        partitioned_df = reindexed_df.repartitionById(
            n_learners, F.pmod("draw", F.lit(n_learners)).cast("int")
        )
        state = np.zeros((2, len(coordinates)))
        for epoch in range(learner.epochs):
            train_fn = partial(
                _train_epoch,
                learner,
                _get_feature_values(coordinates) * scales,
                state,
                epoch,
            )
            state = _merge_learner_updates(
                partitioned_df.sortWithinPartitions("draw").mapInArrow(
                    train_fn, _LEARNER_UPDATE_SCHEMA
                ),
                state,
                learner,
            )
    weights = learner.weights(*state) * scales
    return ToxicityModel(
        coordinates[weights != 0], weights[weights != 0].astype(np.float32)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hashed coordinate of every word and word pair, including duplicates."""
    offsets, data = get_string_buffers(pc.utf8_lower(texts))
    words = Words.of(binary_array(offsets, _SEPARATOR_TRANSLATION_TABLE[data]))
    hashes = words.hashes()
    word_doc_idx = enumerate_runs(words.counts)[0]
    shift = np.uint64(64 - _HALF_BITS)
    doc_idx = [word_doc_idx]
    coordinates = [(hashes >> shift).astype(np.int32)]
    for distance in _PAIR_DISTANCES:
        is_same_doc = word_doc_idx[:-distance] == word_doc_idx[distance:]
        pair_hashes = (
            hashes[:-distance] * GOLDEN_RATIO_64
            + hashes[distance:]
            + np.uint64(distance)
        ) * GOLDEN_RATIO_64
        doc_idx.append(word_doc_idx[distance:][is_same_doc])
        coordinates.append(
            (pair_hashes[is_same_doc] >> shift).astype(np.int32) + (1 << _HALF_BITS)
        )
    return np.concatenate(doc_idx), np.concatenate(coordinates)


def _deduplicate_features(
    doc_idx: np.ndarray, coordinates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features within each document. The result is sorted by document index."""
    pair_keys = np.sort(doc_idx * _N_COORDINATES + coordinates)
    doc_idx, coordinates = np.divmod(
        pair_keys[find_run_offsets(pair_keys)[:-1]], _N_COORDINATES
    )
    return doc_idx, coordinates.astype(np.int32)


def _get_feature_values(coordinates: np.ndarray) -> np.ndarray:
    return np.where(
        coordinates >> _HALF_BITS == 1, np.float32(_PAIR_VALUE), np.float32(1)
    )


def _sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def _add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _BYTES_PER_CHUNK):
        doc_idx, coordinates = _deduplicate_features(*_extract_features(chunk["text"]))
        features = binary_array(
            lengths_to_offsets(np.bincount(doc_idx, minlength=len(chunk))), coordinates
        )
        size = np.diff(get_string_buffers(chunk["text"])[0]) + 1
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "toxic": chunk["toxic"],
                "size": size,
                "features": features,
            }
        )


def _iter_feature_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of examples, each with its feature offsets and flattened feature array."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["features"]).to_numpy() // 4 + 1, _FEATURES_PER_CHUNK
        ):
            offsets, data = get_string_buffers(batch["features"][row_slice])
            yield batch[row_slice], offsets // 4, data.view(np.int32)


def _select_features(
    examples: DataFrame,
    learner: FtrlParams,
    n_examples: np.ndarray,
    n_features: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinates selected for training, in ascending order with the bias last, and their scale factors."""

    def screen_bucket(
        bucket: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_start = bucket[0].as_py() * _COORDINATES_PER_BUCKET
        counts = np.zeros((_COORDINATES_PER_BUCKET, 2))
        for batch in batches:
            cells, cell_counts = (
                get_string_buffers(batch[name])[1].view(np.int32)
                for name in ("cell", "count")
            )
            counts += np.bincount(
                cells - 2 * bucket_start, cell_counts, counts.size
            ).reshape(-1, 2)
        scales = _log_count_ratios(counts, n_features, learner.smoothing)
        # Estimate the gradient magnitude accumulated over all epochs at the optimal bias-only model.
        residuals = (
            n_examples[::-1]
            * learner.toxic_weight
            / (n_examples @ [1, learner.toxic_weight])
        )
        coordinates = bucket_start + np.arange(len(counts), dtype=np.int32)
        gradients = (
            learner.epochs
            * _get_feature_values(coordinates)
            * scales
            * np.abs(counts @ (residuals * [1, -1]))
        )
        yield pa.record_batch(
            {
                "coordinate": coordinates[gradients > learner.l1],
                "scale": scales[gradients > learner.l1],
            }
        )

    counts_df = examples.mapInArrow(
        _count_features, "bucket INT, cell BINARY, count BINARY"
    )
    screened_df = counts_df.groupBy("bucket").applyInArrow(
        screen_bucket, "coordinate INT, scale DOUBLE"
    )
    selected = screened_df.toArrow().sort_by("coordinate")
    return np.append(selected["coordinate"].to_numpy(), np.int32(_BIAS)), np.append(
        selected["scale"].to_numpy(), 1
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the partition's examples per feature and class, keyed by `cell = 2 * coordinate + is_toxic`."""
    counts = np.zeros(2 * _N_COORDINATES, np.int32)
    for chunk, offsets, coordinates in _iter_feature_chunks(batches):
        is_toxic = np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        np.add.at(counts, 2 * coordinates + is_toxic, np.int32(1))
    cells = np.flatnonzero(counts).astype(np.int32)
    yield pack_buckets(
        cells // (2 * _COORDINATES_PER_BUCKET), {"cell": cells, "count": counts[cells]}
    )


def _log_count_ratios(
    counts: np.ndarray, n_features: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each coordinate's absolute log count ratio, ignoring its first occurrence in each class."""
    non_toxic, toxic = (
        np.maximum(counts - 1, 0) * ((n_features + 1).sum() / (n_features + 1))
        + smoothing
    ).T
    return np.abs(np.log(toxic / non_toxic))


def _reindex_features(
    coordinates: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each feature with its index in `coordinates`, dropping features that are not listed."""
    coordinate_to_index = np.full(_N_COORDINATES + 1, -1, np.int32)
    coordinate_to_index[coordinates] = np.arange(len(coordinates))
    for chunk, offsets, features in _iter_feature_chunks(batches):
        indices = coordinate_to_index[features]
        selected_features = binary_array(
            lengths_to_offsets(indices >= 0)[offsets], indices[indices >= 0]
        )
        yield chunk.drop_columns("features").append_column(
            "features", selected_features
        )


def _train_epoch(
    learner: FtrlParams,
    values: np.ndarray,
    state: np.ndarray,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL epoch over a partition and yield its updates.

    `z` accumulates gradients, corrected for the changing learning rates, and `n` accumulates squared gradients.
    """
    (z, n), rng = state.copy(), np.random.default_rng(epoch)
    for chunk, offsets, features in _iter_feature_chunks(batches):
        for (start, stop), toxic in zip(
            pairwise(offsets.tolist()), chunk["toxic"].to_pylist()
        ):
            idx = np.append(
                features[start:stop][rng.random(stop - start) >= learner.dropout],
                len(values) - 1,
            )
            old_z, old_n = z[idx], n[idx]
            weights = learner.weights(old_z, old_n)
            error = _sigmoid(weights @ values[idx]) - toxic
            gradient = (error * learner.toxic_weight if toxic else error) * values[idx]
            n[idx] = new_n = old_n + gradient * gradient
            z[idx] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / learner.alpha * weights
            )
    idx = np.flatnonzero(z != state[0])
    deltas = {
        "absorbed": learner.absorbed(z[idx]) - learner.absorbed(state[0, idx]),
        "squares": n[idx] - state[1, idx],
    }
    yield pa.record_batch(
        {"index": idx, **deltas, "weight": learner.weights(z[idx], n[idx])}
    )


def _merge_learner_updates(
    progress: DataFrame, state: np.ndarray, learner: FtrlParams
) -> np.ndarray:
    """Merge all learners' updates into a new state. With a single learner, the result is that learner's state.

    Changes to the L1-clipped gradients and the squared gradients are summed. Weights are averaged, because each
    learner has already taken a full step independently.
    """
    # Sum as decimals so the result is independent of row order and training is reproducible.
    sums = (
        F.sum(F.col(name).cast("decimal(38, 18)")).cast("double")
        for name in ("absorbed", "squares", "weight")
    )
    merged = progress.groupBy("index").agg(*sums, F.count("*")).toArrow()
    idx, clipped_z_delta, n_delta, weight_sum, n_learners = (
        column.to_numpy() for column in merged.columns
    )
    z, n = state.copy()
    n[idx] += n_delta
    z[idx] = learner.absorbed(
        learner.absorbed(z[idx]) + clipped_z_delta
    ) - weight_sum / n_learners * learner.inertia(n[idx])
    return np.stack([z, n])


def _score_rows(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coordinates, weights = model.value
    dense_weights = np.zeros(_N_COORDINATES + 1, np.float32)
    dense_weights[coordinates] = weights * _get_feature_values(coordinates)
    has_weight = dense_weights != 0
    for chunk in iter_text_chunks(batches, _BYTES_PER_CHUNK):
        doc_idx, features = _extract_features(chunk["text"])
        is_active = has_weight[features]
        doc_idx, features = _deduplicate_features(
            doc_idx[is_active], features[is_active]
        )
        margins = np.bincount(doc_idx, dense_weights[features], len(chunk)) + float(
            dense_weights[_BIAS]
        )
        yield pa.record_batch({"row": chunk["row"], "score": _sigmoid(margins)})
