"""Generate high-recall PII candidate spans and their classifier features."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    forall,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from tickflow.llm.corpus import row_key
from tickflow.llm.spans import Pattern, find_spans

BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARACTERS = 32
_DIGIT = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.try_cast("int") * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(13, 19) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A pattern for one kind of PII, with an optional validator (``proof``).

    Matches that pass validation are base spans, which are selected regardless of model score.
    """

    kind: str
    pattern: Pattern
    proof: Callable[[Column], Column] | None = None


# Possessive quantifiers and leading lookbehinds keep matching linear on runs of any length.
GENERATORS = {
    "email": CandidateGenerator(
        "email",
        Pattern(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
            r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            clue="@",
        ),
        isnotnull,
    ),
    "ip": CandidateGenerator(
        "ip", Pattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT), _is_ip
    ),
    "card": CandidateGenerator(
        "card", Pattern(r"[0-9](?:[\x20-]?[0-9]){12,}+", _DIGIT), _is_card
    ),
    "phone": CandidateGenerator(
        "phone", Pattern(r"\+[0-9][\x20().0-9-]+[0-9]", _DIGIT), _is_phone
    ),
    "spelled_email": CandidateGenerator(
        "email",
        Pattern(
            r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
            r"(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]++)++",
            clue=r"dot[\]) ]",
        ),
    ),
    "ip_v6": CandidateGenerator(
        "ip",
        Pattern(
            r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", clue=":"
        ),
    ),
    "lone_card": CandidateGenerator(
        "card", Pattern(r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3})(?!\d)", _DIGIT)
    ),
    "local_phone": CandidateGenerator(
        "phone",
        Pattern(
            r"(?<![\d(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)"
            r"\d{3,4}[ .-]?\d{3,4}(?!\d)",
            _DIGIT,
        ),
    ),
    "ssn": CandidateGenerator(
        "ssn", Pattern(r"(?<!\d)\d{3}[ -]\d{2}[ -]\d{4}(?!\d)", _DIGIT)
    ),
    "iban": CandidateGenerator(
        "iban",
        Pattern(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b", _DIGIT),
    ),
    "date": CandidateGenerator(
        "birthdate",
        Pattern(r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)", _DIGIT),
    ),
}

# Keywords that often precede a value, grouped by category. The model learns their importance.
_CONTEXT_KEYWORDS = {
    "contact": "call|cell|contact|e-?mail|fax|mobile|phone|reach|tel|telefon|teléfono|write",
    "payment": "account|amex|card|carte|iban|karte|konto|mastercard|pay|tarjeta|transfer|visa",
    "identity": "insurance|passport|security|ssn|taxpayer",
    "birth": "birth|birthday|born|dob|geboren|nacido|naissance",
    "network": "address|client|host|ip|login|visitor",
    "goods": "barcode|invoice|isbn|item|order|part|ref|serial|sku|ticket|tracking",
    "technical": "build|checksum|duration|firmware|mac|release|section|timestamp|version",
    "event": "deadline|due|posted|published|updated",
}

KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS.values()))


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return all candidate spans in ``docs``. Spans may overlap.

    The output columns are ``key``, ``kind``, ``start``, ``end``, ``base`` and the array ``features``.
    """
    patterns = {name: generator.pattern for name, generator in GENERATORS.items()}
    matches = find_spans(docs, row_key(), patterns, _CONTEXT_CHARACTERS)
    pattern_flags = {name: col("pattern") == name for name in GENERATORS}
    kinds = [
        when(pattern_flags[name], generator.kind)
        for name, generator in GENERATORS.items()
    ]
    validations = [
        when(pattern_flags[name], generator.proof(col("value")))
        for name, generator in GENERATORS.items()
        if generator.proof
    ]
    candidates = matches.withColumns(
        {"kind": coalesce(*kinds), "base": coalesce(*validations, lit(False))}
    )
    features = [
        *pattern_flags.values(),
        col("base"),
        *_format_features(),
        *_context_features(),
    ]
    vector = array(*(feature.cast("double") for feature in features))
    return candidates.select(
        "key", "kind", "start", "end", "base", vector.alias("features")
    )


def _format_features() -> list[Column]:
    value = col("value")
    digits = _extract_digits(value)
    return [
        length(value),
        length(digits),
        size(array_distinct(split(digits, ""))),
        F.ascii(digits),
        _is_card(value),
        *(
            regexp_count(value, lit(regex))
            for regex in ("[0-9]+", "[ ]", "-", r"\.", ":", r"\(")
        ),
    ]


def _context_features() -> list[Column]:
    before, after = col("before"), col("after")
    within_three_words = r"(?iU)\b(?:{})\b(?:\W+\w+){{0,2}}\W*\z"
    return [
        *(
            before.rlike(within_three_words.format(keywords))
            for keywords in _CONTEXT_KEYWORDS.values()
        ),
        before.rlike(r"(?:\w|\d[ .,/-])\z"),
        before.rlike(r"[#\p{Sc}] ?\z"),
        after.rlike(r"\A(?:\w|[ .,/-]\d)"),
        after.rlike(r"(?i)\A ?(?:bytes|dollars|euros|kg|km|ms|people|units|views)\b"),
    ]
