"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickflow.llm.corpus import WORD_PATTERN

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "count",
        "counts",
        "size",
        "kept",
        "group",
        "digest",
        "spans",
        "start",
    ),
    *("n_words", "node", "doc", "taken", "window", "features", "a.b"),
)


def make_text(seed: object, num_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghijklmnpqrsuvwy", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **fields
) -> list[dict]:
    return [
        make_document(doc_id, text, **fields)
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents(text: str) -> list[dict]:
    """Build rows covering nulls in every column, blank texts, a duplicate row and a reused id."""
    return [
        make_document(None, None, None, None),
        make_document(None, f"{make_text('no id', 60)} {text}"),
        make_document(-3, None),
        make_document(-2, "", lang=None),
        make_document(-1, " \t\n\x0b\x0c\r", source=None),
        *[make_document(9001, f"{make_text('twice', 60)} é😀 {text}", None, None)] * 2,
        make_document(9002, f"{text} {make_text('one of two', 60)}"),
        make_document(9002, make_text("two of two", 60)),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a documents DataFrame with three partitions."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), _DOCUMENT_SCHEMA)
    ).repartition(3)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task that reads them at the end of its first attempt."""

    def inject_failure(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(inject_failure, df.schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan contains operators that run in Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))


def count_shuffled_documents(df: DataFrame) -> int:
    """Execute the query and count the shuffle records that carry a packed ``row`` column."""

    def count_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        total = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if name == "Exchange" and "row" in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
