"""Language identification with averaged subword embeddings, based on Joulin et al., "Bag of Tricks" (EACL 2017).

The byte n-grams of each word are hashed into an embedding table. A text is represented by the mean of its n-gram
embeddings, and a linear softmax layer predicts the language. The model is trained with stochastic gradient descent
(SGD) on a bounded sample, then applied to the full text of every document without a shuffle.

Averaging discards the amount of evidence, so the softmax uses a length-dependent temperature, calibrated on
held-out documents. A score is then the probability that the prediction is correct, and rejecting scores below
`min_score` bounds the misclassification risk of each accepted text.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    utf8_bytes,
)
from tiffin.llm.frames import text_size, pack_row
from tiffin.llm.tasks import apply_arrow_udf
from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.operators.ordering import first_per_key, top_n_per_key

UNDETERMINED = "und"
MIN_SCORE = 0.6

_PREDICTION_TYPE = "struct<lang_pred string, score double, accepted boolean>"
_SHARED_FIELDS = ("hash_bits", "sharpness", "half_length")
_LONGEST_SUBWORD = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample is capped at `sample_docs` distinct, untruncated texts and `sample_bytes`, split equally across
    languages. Only a language's first text may exceed its byte budget. Each step trains on `batch` spans of 1 to
    `longest_stretch` words, so the model also handles short texts. The embedding table has 2 ** `hash_bits` rows.
    """

    sample_docs: int = 4000
    sample_bytes: int = 16 << 20
    hash_bits: int = 17
    dimensions: int = 16
    steps: int = 400
    batch: int = 32
    longest_stretch: int = 64
    learning_rate: float = 8.0
    calibration_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. `evidence[language, subword]` is the embedding table multiplied by the linear layer."""

    languages: tuple[str, ...]
    evidence: np.ndarray
    hash_bits: int
    sharpness: float = 1.0
    half_length: float = 0.0

    def mean_logits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits of the mean embedding and the subword count for each text."""
        vocab_size = len(words.distinct)
        subword_counts, word_logits = np.zeros(vocab_size), np.zeros(
            (len(self.languages), vocab_size)
        )
        for hashes, word_ids in _hash_subwords(words.distinct, self.hash_bits):
            subword_counts += np.bincount(word_ids, minlength=vocab_size)
            for per_word, per_subword in zip(word_logits, self.evidence):
                per_word += np.bincount(word_ids, per_subword[hashes], vocab_size)
        text_ids = offsets_to_segment_ids(words.offsets)
        num_texts = len(words.offsets) - 1
        lengths, *logit_sums = (
            np.bincount(text_ids, per_word[words.codes], num_texts)
            for per_word in (subword_counts, *word_logits)
        )
        return np.transpose(logit_sums / np.maximum(lengths, 1)), lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logits, lengths = self.mean_logits(_words_of(texts))
        probabilities = _scale_logits(logits, lengths, self.sharpness, self.half_length)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probabilities.max(axis=1)], ["lang_pred", "score"]
        )


def train(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Train a model on a sample of `text` and `lang`. Return None if no row has both a label and a letter."""
    sample = (
        _sample_training_data(labelled_docs, config)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    return (
        fit(sample["text"].combine_chunks(), sample["lang"].combine_chunks(), config)
        if len(sample)
        else None
    )


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new Parquet table, one row per language, for use on unlabelled crawls."""
    shared_fields = {
        name: [getattr(model, name)] * len(model.languages) for name in _SHARED_FIELDS
    }
    table = pa.table(
        {
            "lang": list(map(str, model.languages)),
            "evidence": list(model.evidence),
            **shared_fields,
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_model`. Its size depends only on the number of languages and `hash_bits`."""
    table = spark.read.parquet(path).toArrow().sort_by("lang")
    shared_fields = {name: table[name][0].as_py() for name in _SHARED_FIELDS}
    return LanguageModel(
        tuple(table["lang"].to_pylist()),
        np.stack(table["evidence"].to_numpy()),
        **shared_fields
    )


def identify_language(
    text: Column, model: LanguageModel | None, min_score: float = MIN_SCORE
) -> Column:
    """Predict the language of the full text, returning a struct of `lang_pred`, `score` and `accepted`.

    If the text is null or has no letters, or there is no model, the result is `und` with a score of 0, not accepted.
    Ties go to the first language by name. Each prediction depends only on that row's text.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(False)).cast(
            _PREDICTION_TYPE
        )

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        language, score = model.predict(texts).flatten()
        is_valid = texts.is_valid()
        columns = {
            "lang_pred": pc.if_else(is_valid, language, UNDETERMINED),
            "score": pc.if_else(is_valid, score, 0.0),
            "accepted": pc.and_(is_valid, pc.greater_equal(score, min_score)),
        }
        return pa.record_batch(columns).to_struct_array()

    valid_text = F.when(_has_letter(text), text)
    return apply_arrow_udf(predict_batch, valid_text, _PREDICTION_TYPE, _SLICE_BYTES)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows accepted by `identify_language`, with all columns unchanged.

    Without a model no language can be ruled out, so only texts with no letters are dropped.
    """
    if model is None:
        log.warning("There is no language model, so all texts with a letter are kept")
        return docs.filter(_has_letter(F.col("text")))
    scored_docs = docs.select(
        pack_row(), identify_language(F.col("text"), model, min_score).alias("verdict")
    )
    return scored_docs.filter("verdict.accepted").select("row.*")


def fit(texts: pa.Array, languages: pa.Array, config: TrainingConfig) -> LanguageModel:
    """Fit and calibrate a model. Every text must contain at least one word."""
    rng = np.random.RandomState(config.seed)
    words = _words_of(texts)
    classes, first_indices, labels = np.unique(
        languages.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True
    )
    is_holdout = rng.random_sample(len(labels)) < config.calibration_share
    is_holdout[first_indices] = False

    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(classes))
    ).astype(np.float32)
    for learning_rate in np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ):
        doc_indices = rng.choice(np.flatnonzero(~is_holdout), config.batch)
        subword_ids, frequencies = _subword_frequencies(
            _sample_spans(words, doc_indices, config.longest_stretch, rng),
            config.hash_bits,
        )
        mean_embeddings = frequencies @ embeddings[subword_ids]
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(len(doc_indices)), labels[doc_indices]] -= 1
        # A subword occurs in few spans per batch. The linear layer is shared by all, so it takes a much smaller step.
        embeddings[subword_ids] -= (
            learning_rate * frequencies.T @ (logit_grads @ weights.T)
        )
        weights -= learning_rate / config.batch**1.5 * mean_embeddings.T @ logit_grads

    uncalibrated = LanguageModel(
        tuple(classes), np.ascontiguousarray((embeddings @ weights).T), config.hash_bits
    )
    doc_indices = rng.choice(
        np.flatnonzero(is_holdout) if is_holdout.any() else len(labels), 4000
    )
    logits, lengths = uncalibrated.mean_logits(
        _sample_spans(words, doc_indices, 4 * config.longest_stretch, rng)
    )

    def log_loss(temperature: tuple[float, float]) -> float:
        return -np.log(
            _scale_logits(logits, lengths, *temperature)[
                np.arange(len(doc_indices)), labels[doc_indices]
            ]
            + 1e-12
        ).sum()

    best_temperature = min(
        product(np.geomspace(1 / 8, 64, 28), (0, 4, 16, 64, 256)), key=log_loss
    )
    return LanguageModel(
        uncalibrated.languages,
        uncalibrated.evidence,
        uncalibrated.hash_bits,
        *best_temperature
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_data(
    labelled_docs: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Draw a sample stratified by language.

    Texts are downsampled by hash first, so the shuffle size does not grow with the corpus. Duplicates have the
    same hash and are sampled once, so a heavily duplicated text cannot dominate its language's sample.
    """
    sample_key = (F.xxhash64(F.lit(config.seed), "text") / 2.0**64 + 0.5).alias("draw")
    eligible_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    ).select("lang", "text", sample_key)
    lang_counts = broadcast_if_small(
        eligible_docs.groupBy("lang").agg(
            F.approx_count_distinct("draw").alias("texts")
        )
    )
    num_languages = max(lang_counts.count(), 1)
    docs_per_lang = max(config.sample_docs // num_languages, 1)

    downsampled = lookup(eligible_docs, lang_counts, "lang").filter(
        F.col("draw") <= 2 * docs_per_lang / F.col("texts")
    )
    sampled = top_n_per_key(
        first_per_key(downsampled, ["lang", "draw"], ["draw"]),
        ["lang"],
        ["draw"],
        docs_per_lang,
        "rank",
    )
    with_cumulative_bytes = sampled.withColumn(
        "bytes", F.sum(text_size()).over(Window.partitionBy("lang").orderBy("rank"))
    )
    within_budget = (F.col("bytes") <= config.sample_bytes // num_languages) | (
        F.col("rank") == 1
    )
    return (
        with_cumulative_bytes.filter(within_budget)
        .select("lang", "rank", "text")
        .orderBy("rank", "lang")
        .limit(config.sample_docs)
    )


def _words_of(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def _hash_subwords(
    words: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes of the space-padded words and each n-gram's word index."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(space, words, space, empty))
    word_ids = offsets_to_segment_ids(offsets)
    hashes = np.ones(len(data), np.uint32)
    for shift in range(_LONGEST_SUBWORD):
        last_bytes = data[shift:]
        hashes = (hashes[: len(last_bytes)] + last_bytes) * _HASH_FACTOR
        within_word = word_ids[: len(last_bytes)] == word_ids[shift:]
        yield hashes[within_word] >> (32 - hash_bits), word_ids[shift:][within_word]


def _sample_spans(
    words: Words, doc_indices: np.ndarray, max_length: int, rng: np.random.RandomState
) -> Words:
    """Sample one span of words from each given document, with a random start and a log-uniform length."""
    word_counts = np.diff(words.offsets)[doc_indices]
    lengths = np.minimum(
        (max_length ** rng.random_sample(len(doc_indices))).astype(np.int64),
        word_counts,
    )
    codes = words.codes[
        concat_ranges(
            words.offsets[doc_indices] + rng.randint(word_counts - lengths + 1), lengths
        )
    ]
    return Words(
        words.distinct.take(codes), np.arange(len(codes)), lengths_to_offsets(lengths)
    )


def _subword_frequencies(spans: Words, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices used by the spans and their relative frequencies in each span."""
    hashes, word_ids = map(
        np.concatenate, zip(*_hash_subwords(spans.distinct, hash_bits))
    )
    subword_ids, column_indices = np.unique(hashes, return_inverse=True)
    counts = np.zeros((len(spans.offsets) - 1, len(subword_ids)), np.float32)
    np.add.at(
        counts, (offsets_to_segment_ids(spans.offsets)[word_ids], column_indices), 1
    )
    return subword_ids, counts / counts.sum(axis=1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _scale_logits(
    logits: np.ndarray, lengths: np.ndarray, sharpness: float, half_length: float
) -> np.ndarray:
    """Apply length-dependent temperature scaling and return the softmax probabilities.

    The scale factor approaches `sharpness` for long texts and is half of that at `half_length` subwords.
    """
    return _softmax(
        logits * (sharpness * lengths / np.maximum(lengths + half_length, 1))[:, None]
    )
