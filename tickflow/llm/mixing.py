"""Sample sources according to target weights, with exact word counts.

Documents in each source are sorted in a deterministic pseudorandom order. Prefix sums of their word
counts locate the cutoff for the source's budget. A budget larger than the source uses full epochs
first, so repeat counts within a source differ by at most one. Only ids and sizes are sorted: texts
are selected by comparing their hash with the source's cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickflow.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    group_key,
    pack_rows,
    row_key,
    text_or_empty,
    unpack_rows,
)
from tickflow.llm.joins import lookup
from tickflow.llm.prefix_sums import tie_breaker_id, with_prefix_sums
from tickflow.llm.repeated_rows import join_numbered
from tickflow.llm.staging import ScratchTables, materialize_result


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code-point order with null last."""
    with ScratchTables(docs.sparkSession, "sources") as scratch:
        sources = scratch.write(docs.select("source").distinct())
        order = [asc_nulls_last("source")]
        one = lit(1).cast("bigint")
        numbered = with_prefix_sums(sources, order, {"number": one}, scratch)
        weight = lit([float(value) for value in cycle])[col("number") % len(cycle)]
        return materialize_result(
            numbered.select("source", weight.alias("weight")), "weights"
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each row of ``docs``.

    The total budget, ``share`` of all words, is allocated by ``weights`` (``source``, ``weight``).
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by
    weight. The output columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``
    and ``taken``, which includes repeats and sums to the rounded target. ``key``, ``group`` (the
    source) and ``seed`` determine the row's position in the sampling order.

    Null is treated as a separate source. Sources with a missing, null or non-positive weight get
    no budget, and multiple weights for one source are summed. Null and empty texts have zero
    words. Every row is counted regardless of its id, including duplicates; other columns are
    ignored. Empty input produces empty output. The same rows and ``seed`` produce the same plan.
    """
    with ScratchTables(docs.sparkSession, "mixing") as scratch:
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        group = group_key("source").alias("group")
        doc_sizes = scratch.write(
            docs.select(
                row_key("source").alias("key"), group, word_count, tie_breaker_id()
            )
        )
        order = ["group", _sampling_order_key(lit(seed)), "serial"]
        doc_offsets = with_prefix_sums(
            doc_sizes, order, {"offset": col("size")}, scratch
        )
        sources = doc_offsets.groupBy("group").agg(
            count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            F.min("offset").alias("source_offset"),
        )
        source_weights = weights.groupBy(group).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = scratch.write(sources.join(source_weights, "group", "left"))
        targets = sources.withColumn(
            "target", _target_word_count(sources, share, max_epochs, scratch)
        )

        budget = F.round("target").cast("bigint")
        source_size = greatest("source_size", lit(1))
        words_taken = _words_taken(
            budget, source_size, col("offset") - col("source_offset")
        )
        order_cols = ["key", "group", lit(seed).alias("seed")]
        plan = lookup(doc_offsets, targets, "group", "documents").select(
            *order_cols,
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
        )
        return materialize_result(plan, "mixture")


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with all columns, repeated as specified by ``plan``.

    If a source's budget ends within a document, that copy is truncated at the last budgeted word
    and ``n_chars`` is updated if present. Rows with the same id, text and source each retain their
    other columns and appear in every full epoch; any of them may end the final epoch.

    ``plan`` must be the complete result of ``plan_mixture`` for these rows. If there are few enough
    sources to broadcast, only the texts at a budget cutoff are shuffled.
    """
    cutoffs = materialize_result(_compute_source_cutoffs(plan), "mixture-cuts")
    rows = pack_rows(docs, key=row_key("source"), group=group_key("source"))
    rows = lookup(rows, cutoffs, "group", "documents")
    order_key = _sampling_order_key(col("seed"))
    cutoff = col("cut")

    num_copies = col("epochs") + (order_key < cutoff).cast("int")
    is_sampled = (
        (order_key != cutoff) & (num_copies > 0) & col("row.text").rlike(WORD_PATTERN)
    )
    full_copies = rows.select(
        "row", explode(when(is_sampled, sequence(lit(1), num_copies)))
    )
    cutoff_plan = plan.join(
        cutoffs.select("group", "cut.key"), ["group", "key"], "semi"
    )
    cutoff_copies = _sample_by_key(
        rows.filter(order_key == cutoff).select("row", "key"),
        materialize_result(cutoff_plan, "cut-rows"),
    )
    return unpack_rows(full_copies).union(cutoff_copies)


def _sampling_order_key(seed: Column) -> Column:
    """Return the sort key for rows within a source. Only duplicate rows tie."""
    return struct(xxhash64(seed, "key").alias("lot"), "key")


def _compute_source_cutoffs(plan: DataFrame) -> DataFrame:
    """Compute each source's number of full ``epochs`` and its cutoff.

    ``cut`` is the sort key of the first row not fully included in the final, partial epoch.
    """
    epochs = call_function("div", col("taken"), col("size")).alias("epochs")
    cutoff_candidate = when(
        col("size") > 0, struct(epochs, _sampling_order_key(col("seed")).alias("cut"))
    )
    sources = plan.groupBy("group", "seed").agg(
        count("*").alias("documents"), F.min(cutoff_candidate).alias("least")
    )
    return sources.select("group", "seed", "documents", "least.*")


def _sample_by_key(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat and truncate packed rows, splitting each key's planned word budget among its rows."""
    key_budgets = plan.groupBy("key").agg(
        F.max("size").alias("size"),
        F.sum("size").alias("epoch"),
        F.sum("taken").alias("taken"),
    )
    rows = join_numbered(rows, key_budgets.filter(col("taken") > 0), plan)
    row_budget = _words_taken(col("taken"), col("epoch"), col("repeat") * col("size"))
    remaining = explode(
        when(row_budget > 0, sequence(row_budget, lit(1), -col("size")))
    )
    copies = rows.withColumn("remaining", remaining)

    prefix_pattern = format_string(
        rf"\A(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", "remaining"
    )
    is_truncated = col("remaining") < col("size")
    text = when(is_truncated, regexp_substr("row.text", prefix_pattern)).otherwise(
        col("row.text")
    )
    overrides = {"text": text}
    if "n_chars" in rows.schema["row"].dataType.names:
        overrides["n_chars"] = when(is_truncated, length(text)).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(copies, **overrides)


def _words_taken(budget: Column, epoch_size: Column, offset: Column) -> Column:
    """Return the word count sampled from the row at ``offset`` in an epoch of ``epoch_size`` words."""
    partial_epoch_words = least("size", greatest(budget % epoch_size - offset, lit(0)))
    return call_function("div", budget, epoch_size) * col("size") + partial_epoch_words


def _target_word_count(
    sources: DataFrame, share: float, max_epochs: int, scratch: ScratchTables
) -> Column:
    """Compute each source's target by water-filling: its weight times a shared level, up to its cap.

    Sources saturate in order of cap / weight. Each source yields a candidate level by assuming that
    all earlier sources are saturated. Candidates increase while that assumption holds and then
    decrease, so the maximum is the correct level.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    total_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.filter(weight > 0)
    sums = {"caps_before": cap, "weight_before": weight}
    ordered = with_prefix_sums(weighted_sources, [cap / weight, "group"], sums, scratch)
    remaining_weight = weighted_sources.agg(F.sum(weight)).scalar() - col(
        "weight_before"
    )
    levels = ordered.select(
        try_divide(total_budget - col("caps_before"), remaining_weight).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return when(weight > 0, least(cap.cast("double"), weight * level)).otherwise(0.0)
