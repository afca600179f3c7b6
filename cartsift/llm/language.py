"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013), whose elastic-net
penalty leaves most of them at exactly zero. Shards are trained in parallel and their updates are averaged after
every epoch. The scores are then calibrated by temperature scaling on a held-out set.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import nested_literal
from cartsift.llm.frames import row_struct
from cartsift.llm.tasks import to_struct_array, apply_arrow_udf
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.sources.shipping import distribute_library

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
NUM_FEATURES = 1 << 18
# The model is broadcast to every executor, so weights are capped at 64 MB: more languages means fewer features.
MAX_WEIGHTS = 1 << 24

_CHARACTERS_PER_STEP = 1 << 18
_SAMPLING_HASH_RANGE = 1 << 52
_EXAMPLES_PER_SHARD = 1_000
_CALIBRATION_STRIDE = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to ``examples_per_language`` distinct texts per language are sampled by hash."""

    examples_per_language: int = 2_000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has shape (features, languages) and at most :data:`MAX_WEIGHTS` entries."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        features, values = tf_idf(text, self.idf)
        return values @ self.weights[features]

    def classify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties go to the first language."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def predict(self, text: Column | str) -> Column:
        """Classify a text column, returning a struct of ``lang_pred`` and ``score``."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def classify_batch(texts: pa.Array) -> pa.Array:
            languages, scores = zip(
                *map(broadcast_model.value.classify, _decode_texts(texts))
            )
            return to_struct_array(lang_pred=languages, score=scores)

        return apply_arrow_udf(classify_batch, "lang_pred string, score double", text)


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all those rows, while training examples are deduplicated. If no row
    qualifies, the returned model has no languages.
    """
    distribute_library(labelled_df.sparkSession)
    valid_df = labelled_df.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER.pattern)
    )
    language_stats = (
        valid_df.groupBy("lang")
        .agg(F.count("*"), F.approx_count_distinct("text"))
        .collect()
    )
    distinct_counts = {
        language: distinct_count for language, _, distinct_count in language_stats
    }
    languages = tuple(sorted(distinct_counts))
    if not languages:
        return LanguageModel((), np.zeros(NUM_FEATURES), np.zeros((NUM_FEATURES, 0)))
    num_features = min(
        NUM_FEATURES, max(2, MAX_WEIGHTS >> (len(languages) - 1).bit_length())
    )
    idf = _inverse_document_frequencies(
        valid_df, sum(row_count for _, row_count, _ in language_stats), num_features
    )
    examples = _sample_examples(valid_df, distinct_counts, config.examples_per_language)
    examples, num_examples = checkpoint_with_metric(examples, F.count("*"))

    is_holdout = F.col("number") % _CALIBRATION_STRIDE == 0
    shards = math.ceil(num_examples / _EXAMPLES_PER_SHARD)
    train_df = examples.filter(~is_holdout).repartitionById(
        shards, F.pmod("draw", F.lit(shards)).cast("int")
    )
    # Sampled hashes are smaller for common languages than for rare ones, so rehash to interleave the languages.
    train_df = checkpoint(train_df.sortWithinPartitions(F.xxhash64("draw", "lang")))
    model = LanguageModel(
        languages, idf, _fit_weights(train_df, shards, languages, idf, config)
    )
    return replace(
        model, temperature=_fit_temperature(examples.filter(is_holdout), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing any existing columns with those names.

    Only ``text`` is used, and it is never truncated. Rows are scored independently, so duplicates get the same result.
    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages.
    """
    scored_df = docs.select(
        row_struct(docs.drop("lang_pred", "score")),
        model.predict("text").alias("prediction"),
    )
    return scored_df.select("row.*", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least ``min_score``.

    A model with no languages cannot score text, so it only drops rows whose text is null or has no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER.pattern))
    scored_df = docs.select(
        row_struct(docs), model.predict("text")["score"].alias("score")
    )
    return scored_df.filter(
        (F.col("score") > 0) & (F.col("score") >= min_score)
    ).select("row.*")


def count_ngrams(
    text: str, num_features: int = NUM_FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of a text's character n-grams, after normalising case and whitespace.

    The n-grams are hashed into ``num_features`` buckets, which must be a power of two.
    """
    padded = f" {' '.join(text.lower().split())} "
    if len(padded) <= _CHARACTERS_PER_STEP:
        return np.unique(_hash_ngrams(padded, num_features), return_counts=True)
    offsets = range(0, len(padded), _CHARACTERS_PER_STEP)
    chunks = (
        padded[start : start + _CHARACTERS_PER_STEP + MAX_NGRAM_LENGTH - 1]
        for start in offsets
    )
    counts = sum(
        np.bincount(_hash_ngrams(chunk, num_features), minlength=num_features)
        for chunk in chunks
    )
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an L2-normalised sparse TF-IDF vector with sublinear term frequencies."""
    features, counts = count_ngrams(text, len(idf))
    values = (1 + np.log(counts)) * idf[features]
    return features, values / np.linalg.norm(values)


def _hash_ngrams(chunk: str, num_features: int) -> np.ndarray:
    """Return the feature index of every n-gram that starts in the first ``_CHARACTERS_PER_STEP`` characters."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    state = np.zeros(len(code_points) + 1, np.uint32)
    hashes = []
    for offset in range(MAX_NGRAM_LENGTH):
        state = state[:-1]
        state = (
            (state ^ (state >> np.uint32(15))) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        hashes.append(state[:_CHARACTERS_PER_STEP])
    return np.concatenate(hashes) >> np.uint32(32 - (num_features - 1).bit_length())


def _inverse_document_frequencies(
    docs: DataFrame, num_docs: int, num_features: int
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_features, np.int64)
        for batch in batches:
            for text in _decode_texts(batch["text"]):
                doc_freqs[count_ngrams(text, num_features)[0]] += 1
        yield _to_sparse_batch(doc_freqs)

    doc_freqs = _sum_sparse_arrays(
        docs.select("text").mapInArrow(count_doc_freqs, "cell long, value double"),
        (num_features,),
    )
    return np.log((1 + num_docs) / (1 + doc_freqs)) + 1


def _sample_examples(
    df: DataFrame, distinct_counts: Mapping[str, int], max_per_language: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each language, numbered from 1."""
    # One language can dominate a corpus, so pre-filter each to slightly more than its sample size before the shuffle.
    fractions = {
        language: (1.25 * max_per_language + 100) / max(1, count)
        for language, count in distinct_counts.items()
    }
    hashed_df = df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE))
    )
    sampled_df = hashed_df.filter(
        F.col("draw")
        < _SAMPLING_HASH_RANGE
        * nested_literal(fractions, "map<string, double>")[F.col("lang")]
    ).distinct()
    ranked_df = sampled_df.withColumn(
        "number", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked_df.filter(F.col("number") <= max_per_language)


def _fit_weights(
    train_df: DataFrame,
    shards: int,
    languages: tuple[str, ...],
    idf: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit the weights with FTRL. The state holds two sums per weight: adjusted gradients and squared gradients."""
    state = np.zeros((2, len(idf), len(languages)), np.float32)
    for _ in range(config.epochs):
        broadcast_state = train_df.sparkSession.sparkContext.broadcast((state, idf))

        def train_shard(
            batches: Iterator[pa.RecordBatch], broadcast_state=broadcast_state
        ) -> Iterator[pa.RecordBatch]:
            initial_state, local_idf = broadcast_state.value
            local_state = initial_state.copy()
            for batch in batches:
                for text, language in zip(
                    _decode_texts(batch["text"]), batch["lang"].to_pylist()
                ):
                    _ftrl_update(
                        local_state,
                        *tf_idf(text, local_idf),
                        languages.index(language),
                        config,
                    )
            yield _to_sparse_batch(local_state - initial_state)

        delta = _sum_sparse_arrays(
            train_df.mapInArrow(train_shard, "cell long, value double"), state.shape
        )
        state = (state + delta / shards).astype(np.float32)
        broadcast_state.unpersist()
    return _ftrl_weights(*state, config)


def _ftrl_weights(
    grad_sums: np.ndarray, sq_grad_sums: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
    thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - config.l1, 0)
    return -thresholded / (
        (config.smoothing + np.sqrt(sq_grad_sums)) / config.learning_rate + config.l2
    )


def _ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    config: TrainingConfig,
) -> None:
    grad_sums, sq_grad_sums = state[:, features]
    weights = _ftrl_weights(grad_sums, sq_grad_sums, config)
    errors = _softmax(values @ weights)
    errors[label] -= 1
    gradient = np.outer(values, errors)
    new_sq_grad_sums = sq_grad_sums + gradient**2
    sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / config.learning_rate
    state[:, features] = grad_sums + gradient - sigma * weights, new_sq_grad_sums


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises cross-entropy. Return 1 if there are no examples.

    Targets use Platt's label smoothing; otherwise, perfectly classified examples would drive the temperature to 0.
    """
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    label_smoothing = 1 / (num_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_TEMPERATURES))
        for batch in batches:
            for text, language in zip(
                _decode_texts(batch["text"]), batch["lang"].to_pylist()
            ):
                logits = broadcast_model.value.logits(text) / _TEMPERATURES[:, None]
                neg_log_probs = (
                    np.logaddexp.reduce(logits, axis=1, keepdims=True) - logits
                )
                label = broadcast_model.value.languages.index(language)
                losses += (1 - label_smoothing) * neg_log_probs[
                    :, label
                ] + label_smoothing * neg_log_probs.mean(axis=1)
        yield _to_sparse_batch(losses)

    losses = _sum_sparse_arrays(
        examples.mapInArrow(compute_losses, "cell long, value double"),
        _TEMPERATURES.shape,
    )
    return float(_TEMPERATURES[losses.argmin()])


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": indices, "value": values.ravel()[indices].astype(np.float64)}
    )


def _sum_sparse_arrays(entries_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the per-task sparse arrays. Data collected to the driver is bounded by ``shape``, not by corpus size."""
    sums = entries_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )
