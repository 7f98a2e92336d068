"""Finding credentials, and telling live ones from examples by who else holds the same value.

A value that many unrelated owners publish was copied from a manual. A random-looking value that
only one owner has, in however many repositories, is probably that owner's own. The whole scan uses
built-in functions, and values leave it only as hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    least,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from tickflow.llm.corpus import digest, row_key
from tickflow.llm.joins import lookup
from tickflow.llm.spans import Pattern, find_spans, drop_contained_spans
from tickflow.llm.staging import ScratchTables, materialize_result

# The secret is the group that ends each pattern. Matches of these three are always reported.
BASE_PATTERNS = {
    "assign": Pattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        clue="[:=]",
    ),
    "access": Pattern(r"(AKIA[A-Z0-9]{16,})", clue="AKIA"),
    "hex": Pattern(r"([0-9a-f]{24,})"),
}

# Published token prefixes, web tokens, key blocks, passwords in addresses and long random words.
# Their matches are reported only if they look live.
EXTENDED_PATTERNS = {
    "vendor": Pattern(
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_)[A-Za-z0-9_-]{16,})",
        clue="[_-]",
    ),
    "jwt": Pattern(r"(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})", clue="eyJ"),
    "pem": Pattern(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
        clue="PRIVATE KEY",
    ),
    "url": Pattern(r"://[^\s:/@]*+:([^\s/@]++)(?=@)", clue="://"),
    "random": Pattern(r"([A-Za-z0-9+_-]{32,}={0,2})"),
}

MIN_SECRET_LENGTH = 6

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{4}|123456"
)


def scan_key(repository: str = "doc_id", owner: str = "source") -> Column:
    """The ``key`` by which ``find_secrets`` refers to a row."""
    return struct(
        row_key().alias("row"),
        col(repository).alias("repository"),
        col(owner).alias("owner"),
    )


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    many_owners: int = 3,
    many_repositories: int = 10,
) -> DataFrame:
    """One row per secret in ``docs``, with how widely its value is held and a ``status``.

    ``repository`` and ``owner`` name the columns that say where a text lies and whose it is.

    * ``example``: ``many_owners`` hold the value, or two owners in ``many_repositories``.
    * ``placeholder``: it is not that widespread, but does not look like a real credential.
    * ``live``: every other value.

    The other columns are ``key``, ``doc_id``, ``kind``, ``start``, ``end``, ``base`` (found by one
    of ``BASE_PATTERNS``), ``secret_hash``, ``n_owners`` and ``n_repositories``. ``start`` is where
    the value begins, and ``match_start`` where its whole match does, as at an assignment's name.

    Null and empty texts hold no secrets, and texts of any length are read whole. A null owner or
    repository counts as one more of them. Repeated rows are reported once, rows with a null or
    shared id each by their own text, and other columns are ignored. No rows give no rows.
    """
    with ScratchTables(docs.sparkSession, "secrets") as scratch:
        candidates = scratch.write(_find_candidates(docs, scan_key(repository, owner)))
        counted = lookup(
            candidates,
            scratch.write(count_secret_occurrences(candidates)),
            "secret_hash",
            "n_spans",
        )
        owners = col("n_owners")
        repositories = col("n_repositories")
        copied = (owners >= many_owners) | (
            (owners > 1) & (repositories >= many_repositories)
        )
        status = (
            when(copied, "example")
            .when(col("plausible"), "live")
            .otherwise("placeholder")
        )
        judged = counted.withColumn("status", status)
        notable = judged.filter(col("base") | (col("status") == "live"))
        reported = drop_contained_spans(notable, [*BASE_PATTERNS, *EXTENDED_PATTERNS])
        where = ["key", "key.row.doc_id", "kind", "start", "end", "match_start", "base"]
        what = ["secret_hash", "n_owners", "n_repositories", "status"]
        return materialize_result(reported.select(*where, *what), "secrets")


def count_secret_occurrences(candidates: DataFrame) -> DataFrame:
    """For each ``secret_hash``: its occurrences, distinct repositories and distinct owners.

    Each level is summed within tasks before it is shuffled, so a ubiquitous value costs little.
    """
    places = candidates.groupBy("secret_hash", "key.owner", "key.repository").count()
    owners = places.groupBy("secret_hash", "owner").agg(
        F.sum("count").alias("n_spans"), count("*").alias("n_repositories")
    )
    return owners.groupBy("secret_hash").agg(
        F.sum("n_spans").alias("n_spans"),
        F.sum("n_repositories").alias("n_repositories"),
        count("*").alias("n_owners"),
    )


def _find_candidates(docs: DataFrame, key: Column) -> DataFrame:
    patterns = BASE_PATTERNS | EXTENDED_PATTERNS
    # One more character lets a pattern look ahead as it did in the text.
    match = concat("value", "after")
    groups = [
        when(col("pattern") == name, regexp_extract(match, pattern.regex, 1))
        for name, pattern in patterns.items()
    ]
    found = find_spans(docs, key, patterns, context=1).withColumn(
        "secret", coalesce(*groups)
    )
    secret = col("secret")
    return found.filter(length(secret) >= MIN_SECRET_LENGTH).select(
        "key",
        col("pattern").alias("kind"),
        (col("end") - length(secret)).alias("start"),
        "end",
        col("start").alias("match_start"),
        col("pattern").isin(*BASE_PATTERNS).alias("base"),
        digest(secret).alias("secret_hash"),
        _is_plausible_secret(secret).alias("plausible"),
    )


def _is_plausible_secret(secret: Column) -> Column:
    """Whether a value mixes letters with digits, varies, and does not call itself an example."""
    variety = size(array_distinct(split(secret, "")))
    varied = variety >= least(length(secret) * 0.6, lit(10))
    return (
        varied
        & secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )
