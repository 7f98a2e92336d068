"""Convert texts to templates by replacing numbers, names and units with typed slots."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_LETTERS = r"[\p{L}\p{M}]"
_CAPITALISED_WORD = rf"\p{{Lu}}\p{{Ll}}{_LETTERS}*+"

# Separator between words within a token. Newlines have already been replaced with tabs.
_WORD_SEPARATOR = r"[\h\r\p{Pd}]++"

_WORD_END = rf"(?!{_LETTERS})"
_DIGITS = r"\d++(?:[.,/:]\d++)*+"
_ONES = "one|two|three|four|five|six|seven|eight|nine"
_TEENS = "ten|eleven|twelve|(?:thir|four|fif|six|seven|eigh|nine)teen"
_TENS = "(?:twen|thir|for|fif|six|seven|eigh|nine)ty"
_SCALE = f"(?:hundred|thousand|[mb]illion|trillion|dozen){_WORD_END}"
_SMALL_NUMBER = f"(?:{_TENS}(?:{_WORD_SEPARATOR}(?:{_ONES}){_WORD_END})?|{_TEENS}|{_ONES}|zero){_WORD_END}"
_SCALE_SUFFIX = f"(?:{_WORD_SEPARATOR}{_SCALE}(?:{_WORD_SEPARATOR}(?:and{_WORD_SEPARATOR})?{_SMALL_NUMBER})?)*+"

# A spelled-out number, e.g. "two hundred and twenty-five". The lookahead rejects most words early.
_SPELLED_NUMBER = f"(?i:(?=[bdefhmnostz])(?:{_SMALL_NUMBER}|{_SCALE}){_SCALE_SUFFIX})"

# A multi-word name, a number, any other word, or a currency or percent sign.
_TOKEN_PATTERN = (
    rf"{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})++|{_SPELLED_NUMBER}|{_LETTERS}++|"
    rf"{_DIGITS}(?i:{_SCALE_SUFFIX})|[\p{{Sc}}%]"
)

# Units of length, mass, volume, time, speed, currency and ratio. Only matched after a number.
_UNITS = (
    "[kcm]?m|(?:kilo|centi|milli)?met(?:er|re)s?|miles?|yards?|foot|feet|ft|inch(?:es)?|"
    "[km]?g|(?:kilo|milli)?grams?|tons?|tonnes?|pounds?|lbs?|ounces?|oz|"
    "m?l|(?:milli)?lit(?:er|re)s?|gallons?|cups?|"
    "m?s|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|kph|"
    "dollars?|cents?|euros?|yen|rupees?|usd|eur|gbp|percent|degrees?"
)

# (pattern, replacement) pairs applied to the newline-delimited tokens.
_SLOT_REPLACEMENTS = (
    (rf"\n(?:\d[^\n]*+|{_SPELLED_NUMBER}(?=\n))", f"\n{NUMBER}"),
    (rf"{NUMBER}\n(?i:{_UNITS})(?=\n)", f"{NUMBER}\n{UNIT}"),
    (r"\n[\p{Sc}%]", f"\n{UNIT}"),
    (r"\n\p{Lu}\p{Ll}[^\n]*+", f"\n{NAME}"),
)


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving case. A multi-word name or number is a single token."""
    return regexp_extract_all(
        replace(text, lit("\n"), lit("\t")), lit(_TOKEN_PATTERN), 0
    )


def value_of(tokens: Column) -> Column:
    """Normalise a token or token array to a lowercase string with single spaces between words."""
    return array_join(tokens_to_words(tokens), " ")


def tokens_to_words(tokens: Column) -> Column:
    """Split tokens into individual lowercase words and numbers."""
    return split(lower(concat_ws(" ", tokens)), _WORD_SEPARATOR)


def tokens_to_template(tokens: Column) -> Column:
    """Map each token to its slot type, or to its lowercase form if it is not a slot."""
    delimited = concat_ws("\n", lit(""), tokens, lit(""))
    for pattern, replacement in _SLOT_REPLACEMENTS:
        delimited = regexp_replace(delimited, pattern, replacement)
    return F.slice(split(lower(delimited), "\n"), 2, F.size(tokens))


def is_slot(entry: Column) -> Column:
    """Return whether a template entry is a slot rather than a literal word."""
    return entry.startswith("<")


def build_template_windows(
    texts: DataFrame, width: int, max_context: Column
) -> DataFrame:
    """Build sliding windows of ``width`` tokens over the ``text`` of each ``key``.

    Each row has the ``position`` of its first token, the text's ``length`` in tokens, the window's
    ``template`` and ``tokens``, and the join key ``window``. The join key is a hash of the
    template. Windows with no literal word are hashed by value instead, since their template would
    match any table of numbers.

    Long runs of slots are compared using the literal words at either end as anchors. Those windows
    extend up to ``max_context`` tokens towards the run, ``lead`` of them before ``position``.
    """
    tokens = col("tokens")
    template = col("template")
    position = col("position")
    tokenized = texts.select("key", tokenize(coalesce("text", lit(""))).alias("tokens"))
    last_start = F.size(tokens) - width
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias(
        "position"
    )
    windows = tokenized.withColumn("template", tokens_to_template(tokens)).select(
        "*", starts
    )
    core, slot_count = col("core"), col("slots")
    with_slot_counts = windows.withColumns(
        {"length": F.size(tokens), "core": F.slice(template, position + 1, width)}
    ).withColumn(
        "slots",
        reduce(operator.add, (is_slot(core[i]).cast("int") for i in range(width))),
    )

    def get_context_size(anchor_index: int, size: Column) -> Column:
        return when(
            (slot_count == width - 1) & ~is_slot(core[anchor_index]), size
        ).otherwise(0)

    lead = get_context_size(width - 1, least(max_context, position))
    trail = get_context_size(0, max_context)
    slice_args = position - lead + 1, lead + width + trail
    value_hash = xxhash64(value_of(F.slice(tokens, position + 1, width)))
    return with_slot_counts.select(
        "key",
        "position",
        "length",
        lead.alias("lead"),
        F.slice(template, *slice_args).alias("template"),
        F.slice(tokens, *slice_args).alias("tokens"),
        when(slot_count == width, value_hash).otherwise(xxhash64(core)).alias("window"),
    )


def build_word_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Build word n-grams of every size in ``widths`` over the ``text`` of each ``key``.

    Each row has ``window`` (a hash of its words, as split by ``tokens_to_words``) and the token
    indices ``first_token`` and ``last_token``.
    """
    tokens = col("tokens")
    position = col("position")
    width = col("width")
    tokenized = texts.select("key", tokenize(coalesce("text", lit(""))).alias("tokens"))
    token_indices = transform(
        tokens, lambda token, i: array_repeat(i, F.size(tokens_to_words(token)))
    )
    words = tokenized.select(
        "key",
        tokens_to_words(tokens).alias("words"),
        flatten(token_indices).alias("owners"),
    )
    last_start = F.size("owners") - width
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias(
        "position"
    )
    windows = words.withColumn("width", explode(lit(list(widths)))).select("*", starts)
    return windows.select(
        "key",
        xxhash64(F.slice("words", position + 1, width)).alias("window"),
        col("owners")[position].alias("first_token"),
        col("owners")[position + width - 1].alias("last_token"),
    )
