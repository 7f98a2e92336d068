"""Quality filters with thresholds fitted per language and source.

German has longer words than English, and a forum has more symbols than a newspaper. Each signal is
therefore sketched per language and source, and a document fails if it lies far outside its group's
interquartile range (IQR). Unlike a fixed percentile, this drops nothing from outlier-free groups.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tickflow.llm import quantile_sketch
from tickflow.llm.corpus import group_key, pack_rows, unpack_rows
from tickflow.llm.joins import lookup
from tickflow.llm.staging import ScratchTables, materialize_result
from tickflow.llm.text_counts import COUNT_FIELDS, REPEAT_WINDOW, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TAIL_SHARE = 0.01


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of the count columns ``part`` and ``whole``.

    When a group's IQR is near zero, its spread falls back to the quartile-to-tail distance, capped
    at ``max_tail_spread`` because the tail may be junk. A group with no spread has a threshold of
    zero, so a ``part`` count of up to ``stray`` always passes to tolerate one chance occurrence.
    """

    part: str
    whole: str
    max_tail_spread: float
    two_sided: bool = False
    stray: int = 1


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal(
        "n_repeat_words", "n_words", 0.15, stray=2 * REPEAT_WINDOW
    ),
    "upper_case": Signal("n_upper_words", "n_words", 0.05),
    "letterless_words": Signal("n_letterless_words", "n_words", 0.05),
}


class Fences(NamedTuple):
    """Outlier settings. ``reach`` is the allowed distance beyond a group's quartiles, in IQRs.

    A group with fewer than ``min_documents`` falls back to its language's thresholds, or to the
    corpus-wide thresholds if the language is also too small.
    """

    reach: float = 3.0
    min_documents: int = 50


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``COUNT_FIELDS`` for each row."""
    with_counts = docs.select(
        "doc_id", "lang", "source", text_counts(col("text")).alias("counts")
    )
    return with_counts.select("doc_id", "lang", "source", "counts.*")


def sketch_signals(text_stats: DataFrame) -> DataFrame:
    """Build a sketch per language, source and signal. Use ``union`` to combine several crawls."""
    signal_map = create_map(
        *(expr for name in SIGNALS for expr in (lit(name), _signal_ratio(name)))
    )
    signals = text_stats.select(
        "lang", "source", explode(signal_map).alias("signal", "value")
    )
    return quantile_sketch.sketch(signals, ["lang", "source", "signal"], "value")


def fit_thresholds(sketches: DataFrame, fences: Fences = Fences()) -> DataFrame:
    """Return the ``documents`` count and fitted ``limits`` for each ``lang`` and ``source``.

    ``limits`` holds inclusive ``low`` and ``high`` bounds for each signal.
    """
    scopes = {
        "own": group_key("lang", "source", lit("source").alias("level")),
        "language": group_key("lang", lit("language").alias("level")),
        "corpus": group_key(lit("corpus").alias("level")),
    }
    with ScratchTables(sketches.sparkSession, "quality") as scratch:
        sketches = scratch.write(sketches)
        scoped_sketches = sketches.withColumn("scope", explode(array(*scopes.values())))
        limits = scratch.write(
            _compute_limits(
                quantile_sketch.merge(scoped_sketches, ["scope", "signal"]), fences
            )
        )
        reliable_limits = limits.filter(col("size") >= fences.min_documents)

        groups = sketches.groupBy("lang", "source").agg(
            (F.sum("count") / len(SIGNALS)).cast("bigint").alias("documents")
        )
        for name in ("own", "language"):
            scoped_groups = groups.withColumn("scope", scopes[name])
            joined = lookup(scoped_groups, reliable_limits, "scope", "size", "left")
            groups = joined.drop("scope", "size").withColumnRenamed("limits", name)
        corpus_limits = (
            limits.filter(col("scope") == scopes["corpus"]).select("limits").scalar()
        )
        resolved_limits = coalesce("own", "language", corpus_limits).alias("limits")
        return materialize_result(
            groups.select("lang", "source", "documents", resolved_limits), "thresholds"
        )


def evaluate_quality(docs: DataFrame, fences: Fences = Fences()) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_FIELDS`` and quality flags for each row of ``docs``.

    ``base_failed`` flags texts that are too short or mostly repetition, regardless of group.
    ``outliers`` lists the signals outside the group's limits. ``kept`` is true if neither applies.

    Null and empty texts have no words and fail. Texts are never truncated. A null language or
    source forms its own group, ids are passed through, and duplicate rows are each counted and get
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    text_stats = materialize_result(compute_text_stats(docs), "text-counts")
    flagged = _with_quality_flags(
        text_stats, fit_thresholds(sketch_signals(text_stats), fences)
    )
    return flagged.select("doc_id", *COUNT_FIELDS, "base_failed", "kept", "outliers")


def filter_by_quality(
    docs: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns regardless of name.

    Pass ``thresholds`` from ``fit_thresholds`` to skip fitting on ``docs``; groups missing from
    them get only the base rules. Text statistics are recomputed to avoid shuffling the texts.
    """
    if thresholds is None:
        thresholds = fit_thresholds(sketch_signals(compute_text_stats(docs)))
    rows = pack_rows(docs, counts=text_counts(col("text")))
    text_stats = rows.select("row", "row.lang", "row.source", "counts.*")
    # Use explode because a filter would be pushed down and compute the text statistics again.
    row_if_kept = explode(when(col("kept"), array("row"))).alias("row")
    return unpack_rows(_with_quality_flags(text_stats, thresholds).select(row_if_kept))


def _signal_ratio(name: str) -> Column:
    return try_divide(SIGNALS[name].part, SIGNALS[name].whole)


def _compute_limits(sketches: DataFrame, fences: Fences) -> DataFrame:
    q1, q3 = col("lower"), col("upper")
    bucket_width = 2 * quantile_sketch.RELATIVE_ERROR * q3

    def compute_bounds(name: str, signal: Signal) -> Column:
        def compute_margin(tail_distance: Column) -> Column:
            tail_spread = least(tail_distance, lit(signal.max_tail_spread))
            return fences.reach * greatest(q3 - q1, tail_spread, bucket_width)

        low = q1 - compute_margin(q1 - col("bottom")) if signal.two_sided else lit(0.0)
        bounds = {"low": low, "high": q3 + compute_margin(col("top") - q3)}
        is_signal = col("signal") == name
        return struct(
            *(
                F.max(when(is_signal, bound)).alias(side)
                for side, bound in bounds.items()
            )
        )

    probabilities = {
        "bottom": TAIL_SHARE,
        "lower": 0.25,
        "upper": 0.75,
        "top": 1 - TAIL_SHARE,
    }
    quantiles = quantile_sketch.estimate_quantiles(
        sketches, ["scope", "signal"], probabilities
    )
    limits = struct(
        *(compute_bounds(name, signal).alias(name) for name, signal in SIGNALS.items())
    )
    return quantiles.groupBy("scope").agg(
        F.max("count").alias("size"), limits.alias("limits")
    )


def _with_quality_flags(text_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    join_key = group_key("lang", "source").alias("group")
    limits = thresholds.select(join_key, "documents", "limits")
    joined = lookup(
        text_stats.select("*", join_key), limits, "group", "documents", "left"
    )
    group_limits = col("limits")

    def is_outlier(name: str, signal: Signal) -> Column:
        in_range = _signal_ratio(name).between(
            group_limits[name]["low"], group_limits[name]["high"]
        )
        return ~in_range & (col(signal.part) > signal.stray)

    outlier_names = [
        when(is_outlier(name, signal), name) for name, signal in SIGNALS.items()
    ]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    flagged = joined.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "outliers": concat_ws(",", *outlier_names),
        }
    )
    return flagged.withColumn("kept", ~col("base_failed") & (col("outliers") == ""))
