"""Where regular expressions match in a text, found with built-in functions in linear time.

Spans count code points from zero, and their end is exclusive.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tickflow.llm.corpus import text_or_empty


class Pattern(NamedTuple):
    """A Java regular expression, tried only on texts that hold the cheaper ``clue``.

    Every match must contain the clue, so that the clue changes nothing but the time taken.
    """

    regex: str
    clue: str = ""


def find_spans(
    docs: DataFrame, key: Column, patterns: Mapping[str, Pattern], context: int = 0
) -> DataFrame:
    """The leftmost, non-overlapping matches of each pattern, once for each distinct ``key``.

    The columns are ``key``, ``pattern`` (its name), ``start``, ``end``, ``value`` and up to
    ``context`` characters ``before`` and ``after``, reaching no further than the pattern's
    neighbouring matches. Splitting a text by a pattern gives the gaps between its matches, and a
    running sum of the lengths of both gives the positions.
    """
    clues = list(dict.fromkeys(pattern.clue for pattern in patterns.values()))
    text = col("text")
    texts = docs.select(key.alias("key"), text_or_empty().alias("text"))
    texts = texts.select(
        "*", *(text.rlike(clue).alias(f"clue{n}") for n, clue in enumerate(clues))
    )

    def matches(pattern: Pattern) -> Column:
        found = regexp_extract_all(text, lit(pattern.regex), 0)
        return when(col(f"clue{clues.index(pattern.clue)}"), found)

    def with_gaps(name: str, pattern: Pattern) -> Column:
        values = col(f"found_{name}")
        gaps = when(size(values) > 0, split(text, pattern.regex))
        return struct(
            lit(name).alias("pattern"), values.alias("values"), gaps.alias("gaps")
        )

    searched = texts.withColumns(
        {f"found_{name}": matches(one) for name, one in patterns.items()}
    )
    cut = searched.select(
        "key", inline(array(*(with_gaps(*one) for one in patterns.items())))
    )
    count = size("values")
    around = arrays_zip("values", F.slice("gaps", 1, count), F.slice("gaps", 2, count))
    each = cut.filter(count > 0).select(
        "key",
        "pattern",
        posexplode(
            around.cast("array<struct<value: string, before: string, after: string>>")
        ),
    )
    narrow = each.select(
        "key",
        "pattern",
        "pos",
        "col.value",
        (length("col.before") + length("col.value")).alias("advance"),
        right("col.before", lit(context)).alias("before"),
        left("col.after", lit(context)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("key", "pattern").orderBy("pos"))
    # Repeated rows collapse in the tasks that read them, before each key's matches are gathered.
    placed = narrow.distinct().repartition("key").withColumn("end", end)
    start = (col("end") - length("value")).alias("start")
    return placed.select("key", "pattern", start, "end", "value", "before", "after")


def drop_contained_spans(spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Drop each span that lies within another of its ``key``, unless it is a ``base`` span.

    Of equal spans, the one whose kind comes first in ``kinds`` stays.
    """
    rank = array_position(lit(list(kinds)), col("kind"))
    widest_first = Window.partitionBy("key").orderBy(
        "start", desc("end"), desc("base"), rank
    )
    reach = F.max("end").over(widest_first.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("_covered", coalesce(reach >= col("end"), lit(False)))
    return flagged.filter(col("base") | ~col("_covered")).drop("_covered")


def build_span_report(
    docs: DataFrame,
    key: Column,
    spans: DataFrame,
    base_kinds: Sequence[str],
    by_kind: bool,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs`` that sums up its spans, for audits and for comparing runs.

    It has the number of base spans of each kind, the SHA-256 of their list, the list of all spans
    and the number of spans that meet each condition in ``counts``. A list is ``kind:start:end``
    joined by commas, ordered by kind and then start, or by start and then kind.
    """
    place = array_position(lit(list(base_kinds)), col("kind"))
    rank = when(place > 0, place).otherwise(len(base_kinds) + 1).alias("rank")
    order = [rank, "kind", "start"] if by_kind else ["start", rank, "kind"]
    entry = struct(*order, "end", concat_ws(":", "kind", "start", "end").alias("label"))

    def listed(entries: Column) -> Column:
        return array_join(sort_array(collect_list(entries))["label"], ",")

    base = {f"n_{kind}": col("base") & (col("kind") == kind) for kind in base_kinds}
    counted = base | dict(counts or {})
    summary = spans.groupBy("key").agg(
        *(count_if(condition).alias(name) for name, condition in counted.items()),
        listed(when(col("base"), entry)).alias("base_spans"),
        listed(entry).alias("spans"),
    )
    joined = docs.select(key.alias("key"), "doc_id").join(summary, "key", "left")
    filled = joined.fillna(0, list(counted)).fillna("", ["base_spans", "spans"])
    checksum = sha2("base_spans", 256).alias("base_sha256")
    return filled.select("doc_id", *base, checksum, "spans", *(counts or {}))
