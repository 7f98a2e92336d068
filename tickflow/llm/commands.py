"""CLI commands for the corpus operators. Each reads Parquet or WARC and writes a new directory.

A command's parameters define its CLI options. Commands never overwrite existing data, so the output
of one is a safe input for the next.
"""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.llm import decontamination, mixing, pii, quality, repeats, sharding, warc
from tickflow.llm.derivatives import derive_records, write_derivatives
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.secret_scan import find_secrets
from tickflow.llm.tiles import Similarity
from tickflow.llm.url_filter import ALLOW, classify_urls
from tickflow.session import build_session

_HELP = {
    "archives": "folder of plain or gzipped WARC files",
    "benchmark": "Parquet with item_id and text",
    "blocklist": "Parquet with the url of each page to block",
    "detector": "folder that train-detector wrote",
    "documents": "Parquet with doc_id, text, lang and source",
    "labelled": "Parquet with doc_id, text and spans of (kind, start, end)",
    "max_documents": "most labelled documents to learn from",
    "max_epochs": "most times that a document is repeated",
    "min_bytes": "length from which a repeated passage is cut",
    "output": "folder to write, which must not exist yet",
    "owner": "column that says whose a text is",
    "pages": "Parquet with a column url",
    "percent": "share of their shingles that near duplicates have in common",
    "reach": "interquartile ranges that a signal may lie beyond its group's quartiles",
    "repository": "column that says where a text lies",
    "seed": "number that decides the order within each source",
    "shards": "number of shards",
    "share": "size of the mixture as a multiple of the corpus's words",
    "weights": "Parquet with source and weight",
    "words": "words to a shingle",
}


def derive(archives: str, output: str) -> None:
    """Convert WARC responses to metadata and plain-text records."""
    records = warc.stream_archives(SparkSession.active(), archives)
    write_derivatives(derive_records(records), output)


def filter_urls(pages: DataFrame, blocklist: DataFrame, output: str) -> None:
    """Keep the pages whose normalized URL is not on the blocklist."""
    classify_urls(pages, blocklist).filter(col("verdict") == ALLOW).write.parquet(
        output
    )


def filter_quality(
    documents: DataFrame, output: str, reach: float = quality.Fences().reach
) -> None:
    """Keep the documents that meet the quality thresholds for their language and source."""
    sketches = quality.sketch_signals(quality.compute_text_stats(documents))
    thresholds = quality.fit_thresholds(sketches, quality.Fences(reach))
    quality.filter_by_quality(documents, thresholds).write.parquet(output)


def train_detector(
    labelled: DataFrame, output: str, max_documents: int = pii.MAX_LABELLED_DOCUMENTS
) -> None:
    """Train a PII detector on labelled documents."""
    pii.train_detector(labelled, max_documents).save(output)


def redact(documents: DataFrame, detector: str, output: str) -> None:
    """Replace PII with placeholder tags."""
    spans = pii.find_personal_data(
        documents, pii.Detector.load(documents.sparkSession, detector)
    )
    pii.redact(documents, spans).write.parquet(output)


def scan_secrets(
    documents: DataFrame, output: str, repository: str = "doc_id", owner: str = "source"
) -> None:
    """Locate secrets and classify each as live, a placeholder or a copied example."""
    find_secrets(documents, repository, owner).write.parquet(output)


def deduplicate(
    documents: DataFrame,
    output: str,
    words: int = Similarity.words,
    percent: int = Similarity.percent,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(documents, Similarity(words, percent)).write.parquet(output)


def cut_repeats(
    documents: DataFrame, output: str, min_bytes: int = repeats.MIN_BYTES
) -> None:
    """Remove repeated passages, keeping the first occurrence."""
    repeats.remove_repeated_text(documents, min_bytes).write.parquet(output)


def decontaminate(documents: DataFrame, benchmark: DataFrame, output: str) -> None:
    """Keep the documents that hold no benchmark item, as written or with other values."""
    decontamination.decontaminate(documents, benchmark).write.parquet(output)


def mix(
    documents: DataFrame,
    weights: DataFrame,
    output: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> None:
    """Downsample or upsample each source to its target weight."""
    plan = mixing.plan_mixture(documents, weights, share, max_epochs, seed)
    mixing.sample_mixture(documents, plan).write.parquet(output)


def shard(documents: DataFrame, shards: int, output: str) -> None:
    """Write shards balanced by byte size, keeping identical texts together."""
    sharding.write_shards(sharding.with_shards(documents, shards), output)


COMMANDS = (
    derive,
    filter_urls,
    filter_quality,
    train_detector,
    redact,
    scan_secrets,
    deduplicate,
    cut_repeats,
    decontaminate,
    mix,
    shard,
)


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand for each of ``COMMANDS``. DataFrame options take a path."""
    parser = ArgumentParser(
        prog="tickflow.llm", description="Preparing text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if param.annotation is DataFrame else param.annotation,
                required=required,
                default=param.default,
                help=_HELP[param.name]
                + ("" if required else " (default: %(default)s)"),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, load the input tables and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session(f"tickflow-{command.__name__}")
    df_params = [
        name for name, hint in command.__annotations__.items() if hint is DataFrame
    ]
    command(**options | {name: spark.read.parquet(options[name]) for name in df_params})
