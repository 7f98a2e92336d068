"""Finding benchmark questions in a corpus, also with other numbers, names and units filled in.

Both sides become templates, and their windows meet in a hash join. Windows that place an item at
nearly the same spot in a document form one match, which counts if its slots were refilled
consistently. Everything is done with built-in functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickflow.llm.bloom import BloomFilter
from tickflow.llm.corpus import pack_rows, row_key, unpack_rows
from tickflow.llm.joins import anti_join_keys
from tickflow.llm.staging import materialize_result
from tickflow.llm.templates import (
    NAME,
    is_slot,
    build_template_windows,
    tokenize,
    value_of,
    build_word_windows,
    tokens_to_words,
)

BROADCAST_BYTES = 64 * 1024 * 1024

# What a window takes beside its characters: offsets and padding, for each of its tokens.
_BYTES_PER_TOKEN = 48

# What the hash and id of an item shorter than a window take in a broadcast.
_BYTES_PER_SHORT_ITEM = 48

# A benchmark too large to broadcast is copied this often, to spread passages that many texts have.
_NUM_SALTS = 32


class MatchCriteria(NamedTuple):
    """What counts as a match: windows of ``width`` tokens that cover ``min_tokens`` of an item.

    A shorter item must be covered whole. Where nothing is changed, each word of a token counts.
    An item of fewer than ``width`` tokens must be copied word for word, and one of fewer than
    ``min_words`` words cannot be told from ordinary text and matches nothing.

    A match with fewer than ``min_literals`` words outside its slots could be any table of numbers,
    so it needs the item's own values. A longer or shorter refill moves the rest of the item, so
    parts that are displaced by up to ``drift`` tokens count together.
    """

    width: int = 8
    min_tokens: int = 13
    min_literals: int = 3
    min_words: int = 3
    drift: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """One row per place where a document holds an item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``key``, ``doc_id``, ``item_id``, ``first_token``, ``matched_tokens`` and
    ``changed_slots``, the number of the item's values that the document replaces. A value must be
    replaced by the same one throughout, and different names must stay different; enough unchanged
    windows are a match in any case. Punctuation and spacing mean nothing, and copies all in lower
    or all in upper case are found too.

    Null and empty texts on either side match nothing, and long ones are read whole. Repeated rows
    are reported once, rows with a null or shared id each by their own text, and other columns are
    ignored. If either table is empty, so is the result.
    """
    texts = docs.select(row_key().alias("key"), "text")
    leaks = _find_template_leaks(texts, benchmark, evidence)
    if (copies := _find_short_item_leaks(texts, benchmark, evidence)) is not None:
        leaks = leaks.unionByName(copies)
    # An item can match both as written and in lower case; the fuller match speaks for the place.
    places = leaks.groupBy("key", "item_id", "shift").agg(
        F.max(struct("matched_tokens", "changed_slots", "first_token")).alias("best")
    )
    return places.select("key", "key.doc_id", "item_id", "best.*")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """One row per row of ``docs``: whether it is ``contaminated``, and by how many items.

    ``matched_tokens`` and ``changed_slots`` are those of its fullest match in ``find_leaks``, of
    equals the most changed, and zero for a clean document.
    """
    summary = (
        find_leaks(docs, benchmark, evidence)
        .groupBy("key")
        .agg(
            F.size(collect_set(struct("item_id"))).alias("n_items"),
            F.max(struct("matched_tokens", "changed_slots")).alias("best"),
        )
    )
    joined = docs.select(row_key().alias("key"), "doc_id").join(summary, "key", "left")
    contaminated = col("n_items").isNotNull().alias("contaminated")
    report = joined.select("doc_id", contaminated, "n_items", "best.*")
    return report.fillna(0, ["n_items", "matched_tokens", "changed_slots"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns."""
    leaked = materialize_result(
        find_leaks(docs, benchmark, evidence).select("key").distinct(), "leaks"
    )
    return unpack_rows(anti_join_keys(pack_rows(docs, key=row_key()), leaked))


def _find_template_leaks(
    texts: DataFrame, benchmark: DataFrame, evidence: MatchCriteria
) -> DataFrame:
    items = _item_windows(benchmark, evidence.width)
    characters = octet_length(concat_ws("", "item.tokens", "item.template"))
    row_bytes = characters + F.size("item.tokens") * _BYTES_PER_TOKEN
    size, longest = items.agg(F.sum(row_bytes), F.max("item.length")).first()
    windows = build_template_windows(texts, evidence.width, lit(longest or 0))
    filled = _align_tokens(_join_windows(windows, items, size or 0), evidence.width)

    def union(arrays: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(arrays)))).alias(arrays)

    parts = filled.groupBy("key", "form", "length", "shift").agg(
        union("pairs"), union("unchanged")
    )
    shifts = Window.partitionBy("key", "form").orderBy("shift")
    nearby = collect_list(struct("pairs", "unchanged")).over(
        shifts.rangeBetween(-evidence.drift, evidence.drift)
    )
    matches = parts.withColumn("nearby", nearby).withColumns(
        {
            name: _extend_alignment(col(name), col("nearby")[name])
            for name in ("pairs", "unchanged")
        }
    )
    pairs = col("pairs")
    unchanged = col("unchanged")
    needed = least("length", lit(evidence.min_tokens))
    worded = (
        F.size(F.filter(pairs, lambda pair: pair["slot"].isNull()))
        >= evidence.min_literals
    )
    refilled = (
        (F.size(pairs) >= needed) & worded & _is_consistent_mapping(_slots(pairs))
    )
    copied = (F.size(unchanged) >= needed) | (
        _count_words(unchanged) >= evidence.min_tokens
    )
    leak = struct(
        "form.item_id",
        (pairs[0]["in_text"] - pairs[0]["in_item"]).alias("shift"),
        F.size(pairs).alias("matched_tokens"),
        F.size(F.filter(_slots(pairs), _is_changed)).alias("changed_slots"),
        pairs[0]["in_text"].alias("first_token"),
    )
    # Unlike a filter, this is not pushed down to where each of its terms would join the parts anew.
    return matches.select("key", inline(when(refilled | copied, array(leak))))


def _extend_alignment(pairs: Column, nearby: Column) -> Column:
    """Sorted ``pairs``, with what the ``nearby`` ones consistently add before and after them.

    Additions keep the order of both item and text, so no token of either counts twice.
    """

    def precedes(first: Column, second: Column) -> Column:
        return (first["in_item"] < second["in_item"]) & (
            first["in_text"] < second["in_text"]
        )

    def add(match: Column, part: Column) -> Column:
        before = F.filter(part, lambda pair: precedes(pair, get(match, 0)))
        after = F.filter(
            part, lambda pair: precedes(get(match, F.size(match) - 1), pair)
        )
        longer = concat(before, match, after)
        return when(_is_consistent_mapping(_slots(longer)), longer).otherwise(match)

    return aggregate(sort_array(nearby), pairs, add)


def _find_short_item_leaks(
    texts: DataFrame, benchmark: DataFrame, evidence: MatchCriteria
) -> DataFrame | None:
    """Whole copies of the items that fill no window, or None if there are no such items."""
    tokens = tokenize(coalesce("text", lit("")))
    words = tokens_to_words(tokens)
    is_short = F.size(tokens).between(1, evidence.width - 1) & (
        F.size(words) >= evidence.min_words
    )
    short = benchmark.filter(is_short)
    count, widths = short.agg(F.count("*"), collect_set(F.size(words))).first()
    if not count:
        return None
    items = materialize_result(
        short.select(xxhash64(words).alias("window"), "item_id").distinct(), "items"
    )
    return _join_windows(
        build_word_windows(texts, widths), items, count * _BYTES_PER_SHORT_ITEM
    ).select(
        "key",
        "item_id",
        col("first_token").alias("shift"),
        (col("last_token") - col("first_token") + 1).alias("matched_tokens"),
        lit(0).alias("changed_slots"),
        "first_token",
    )


def _align_tokens(hits: DataFrame, width: int) -> DataFrame:
    """Each hit's ``pairs`` of tokens: their places ``in_item`` and ``in_text``, and their ``slot``.

    They go beyond the window as far as both sides carry the same template. ``unchanged`` holds
    those of the window itself, if it has all the item's values.
    """
    item = col("item")

    def sides(name: str, step: Column) -> tuple[Column, Column]:
        return get(item[name], item["lead"] + step), get(name, col("lead") + step)

    def differs(step: Column) -> Column:
        asked, found = sides("template", step)
        return coalesce(asked != found, lit(True))

    def pair(step: Column) -> Column:
        entry, _ = sides("template", step)
        asked, found = map(value_of, sides("tokens", step))
        slot = struct(entry.alias("type"), asked.alias("asked"), found.alias("found"))
        return struct(
            (item["position"] + step).alias("in_item"),
            (col("position") + step).alias("in_text"),
            when(is_slot(entry), slot).alias("slot"),
        )

    before = F.filter(sequence(lit(-1), -item["lead"] - 1), differs)[0]
    after = F.filter(
        sequence(lit(width), F.size(item["tokens"]) - item["lead"]), differs
    )[0]
    core = transform(sequence(lit(0), lit(width - 1)), pair)
    return hits.select(
        "key",
        item["key"].alias("form"),
        "item.length",
        (col("position") - item["position"]).alias("shift"),
        transform(sequence(before + 1, after - 1), pair).alias("pairs"),
        when(~exists(_slots(core), _is_changed), core).alias("unchanged"),
    )


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The windows of each item as written and in lower case, where no word looks like a name."""
    spellings = explode(array_distinct(array("text", lower("text")))).alias("text")
    forms = benchmark.select("item_id", spellings).distinct()
    keyed = forms.select(
        struct("item_id", xxhash64("text").alias("hash")).alias("key"), "text"
    )
    item = struct("key", "position", "length", "lead", "template", "tokens").alias(
        "item"
    )
    windows = build_template_windows(keyed, width, col("length"))
    return materialize_result(windows.select("window", item), "benchmark-windows")


def _join_windows(windows: DataFrame, items: DataFrame, item_bytes: int) -> DataFrame:
    if item_bytes <= BROADCAST_BYTES:
        return windows.join(broadcast(items), "window")
    probed = BloomFilter(items.select("window")).probe(windows, "window", "possible")
    salted = probed.filter("possible").withColumn(
        "salt", pmod(F.hash("key"), lit(_NUM_SALTS))
    )
    copies = items.withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
    return salted.join(copies.hint("shuffle_hash"), ["window", "salt"])


def _count_words(pairs: Column) -> Column:
    def add(total: Column, slot: Column) -> Column:
        return total + when(slot.isNull(), 1).otherwise(
            F.size(tokens_to_words(slot["asked"]))
        )

    return aggregate(pairs["slot"], lit(0), add)


def _slots(pairs: Column) -> Column:
    return array_distinct(array_compact(pairs["slot"]))


def _is_changed(slot: Column) -> Column:
    return slot["asked"] != slot["found"]


def _is_consistent_mapping(slots: Column) -> Column:
    """Whether distinct ``(type, asked, found)`` map values to one value, and names one to one."""

    def all_differ(values: Column) -> Column:
        return F.size(array_distinct(values)) == F.size(values)

    asked = transform(slots, lambda slot: concat(slot["type"], slot["asked"]))
    names = F.filter(slots, lambda slot: slot["type"] == NAME)
    return all_differ(asked) & all_differ(names["found"])
