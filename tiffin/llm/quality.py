"""Quality filters with adaptive thresholds per language and source.

Signal distributions vary: German words are longer than English ones, and programming sites are symbol-heavy.
Each signal therefore gets a quantile sketch per peer group (language and source), and a document is rejected
if it is far outside the interquartile range (IQR). Unlike a fixed percentile cutoff, this rejects nothing
from a clean source.

Sketches cover all documents, deduplicated by text within each peer group. Otherwise an error page that
dominates a source would become the baseline, and the real documents would be flagged as outliers.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import sketches
from tiffin.llm.arrays import (
    Words,
    count_per_segment,
    offsets_to_segment_ids,
    split_words,
    utf8_bytes,
)
from tiffin.llm.frames import pack_row
from tiffin.llm.tasks import apply_arrow_udf
from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.session import materialize

PEER_GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_SYMBOLS = b"#*$%&|<>"
# Keeps the integer-encoded (document, trigram) keys below 2**63 to avoid overflow.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two count columns.

    `slack` is added to the peer group's IQR. Most documents contain no symbols, so both quartiles are zero
    and, without slack, a single symbol would be an outlier.
    """

    part: str
    whole: str
    slack: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", slack=0.5, can_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", slack=0.04),
    "capitals": Signal("n_capitals", "word_chars", slack=0.1),
    "repeated_lines": Signal("n_dup_lines", "n_lines", slack=0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", slack=0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. `min_words` and `max_repeat_percent` are base rules applied to every source.

    A signal is out of bounds if it is more than `reach` * (IQR + slack) beyond the nearest quartile; 3 gives
    Tukey's outer fences. A source with fewer than `min_peers` distinct texts in a language falls back to the
    language-level bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_peers: int = 30
    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, lang, source, `COUNT_COLUMNS`, `base_failed`, `out_of_bounds` signals and `kept` per row.

    Null or blank texts have zero counts, fail the base rules and do not affect the bounds. A null lang or
    source forms its own group. Duplicate rows are all returned with the same result, and bounds are
    inclusive. Other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(compute_text_metrics(docs, F.col("doc_id")))
    return apply_quality_rules(
        metrics, compute_signal_bounds(sketch_signals(metrics, rules), rules), rules
    ).drop("text_hash")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the full rows that `build_quality_report` marks as kept. Texts are scanned twice but not shuffled."""
    bounds = compute_signal_bounds(
        sketch_signals(compute_text_metrics(docs), rules), rules
    )
    return (
        apply_quality_rules(compute_text_metrics(docs, pack_row()), bounds, rules)
        .where("kept")
        .select("row.*")
    )


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return the passthrough columns, lang and source, plus `text_hash` and `COUNT_COLUMNS` for each full text."""
    counts = apply_arrow_udf(
        _count,
        "text",
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        _SLICE_BYTES,
    )
    metrics = docs.select(
        *passthrough_cols,
        *PEER_GROUP_KEYS,
        F.xxhash64("text").alias("text_hash"),
        counts.alias("counts"),
    )
    return metrics.select("*", "counts.*").drop("counts")


def sketch_signals(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a sketch per language, source and signal. Sketches from separate runs can be stored and unioned."""
    deduped = metrics.select(*PEER_GROUP_KEYS, "text_hash", *COUNT_COLUMNS).distinct()
    values = deduped.select(
        *PEER_GROUP_KEYS,
        *(signal.value().alias(name) for name, signal in rules.signals.items()),
    )
    return sketches.build_sketch(
        values.unpivot(list(PEER_GROUP_KEYS), None, "signal", "value"),
        [*PEER_GROUP_KEYS, "signal"],
        "value",
    )


def compute_signal_bounds(signal_sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a `bounds` map of each signal's `low` and `high` thresholds per language and source."""
    signal_sketches = materialize(signal_sketches)
    slack = F.create_map(
        *(
            F.lit(item)
            for name, signal in rules.signals.items()
            for item in (name, signal.slack)
        )
    )

    def compute_iqr_bounds(keys: list[str], name: str) -> DataFrame:
        quartiles = sketches.compute_quantiles(
            signal_sketches, keys, first=0.25, third=0.75
        )
        margin = rules.reach * (
            F.col("third") - F.col("first") + slack[F.col("signal")]
        )
        bounds = F.struct(
            (F.col("first") - margin).alias("low"),
            (F.col("third") + margin).alias("high"),
        )
        return quartiles.select(
            *keys, F.col("weight").alias(f"{name}_size"), bounds.alias(name)
        )

    candidate_bounds = lookup(
        compute_iqr_bounds([*PEER_GROUP_KEYS, "signal"], "own"),
        compute_iqr_bounds(["lang", "signal"], "language"),
        ["lang", "signal"],
        nulls_match=True,
    )
    effective_bounds = F.when(
        F.col("own_size") >= rules.min_peers, F.col("own")
    ).otherwise(F.col("language"))
    return candidate_bounds.groupBy(*PEER_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("signal", effective_bounds))).alias(
            "bounds"
        )
    )


def apply_quality_rules(
    metrics: DataFrame, bounds: DataFrame, rules: QualityRules
) -> DataFrame:
    """Join text metrics to their bounds and add `base_failed`, `out_of_bounds` and `kept`."""

    def flag_out_of_bounds(name: str, signal: Signal) -> Column:
        signal_bounds = F.col("bounds")[name]
        is_too_low = (signal.value() < signal_bounds["low"]) & F.lit(
            signal.can_be_too_low
        )
        return F.when(
            (signal.value() > signal_bounds["high"]) | is_too_low, F.lit(name)
        )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    checks = {
        "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
        "out_of_bounds": F.array_compact(
            F.array(*(flag_out_of_bounds(*entry) for entry in rules.signals.items()))
        ),
    }
    checked = lookup(
        metrics, broadcast_if_small(bounds), PEER_GROUP_KEYS, nulls_match=True
    ).withColumns(checks)
    return checked.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_bounds") == 0)
    ).drop("bounds")


def _count(texts: pa.Array) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    line_counts, distinct_line_counts = _count_lines(texts)
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.bincount(
            offsets_to_segment_ids(words.offsets), word_lengths, len(texts)
        ),
        "n_symbols": count_per_segment(
            np.isin(np.arange(256), list(_SYMBOLS))[data], offsets
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": count_per_segment(_in_repeated_trigram(words), words.offsets),
        "n_lines": line_counts,
        "n_capitals": count_per_segment(
            (data >= ord("A")) & (data <= ord("Z")), offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_indices = (
        pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    )
    codes = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(text_indices * len(codes) + codes).duplicated()
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        text_indices[~is_duplicate], minlength=len(texts)
    )


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    codes = words.codes.astype(np.int64)
    text_indices = offsets_to_segment_ids(words.offsets)
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_codes, _ = pd.factorize(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_codes * vocab_size + codes[starts + 2]).duplicated(keep=False)
    ]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
