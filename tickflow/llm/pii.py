"""Detect and redact PII using gradient-boosted trees over candidate spans.

Candidate generators favour recall over precision. The trees score each candidate on its format and
context, and isotonic regression calibrates the scores into probabilities. A threshold for each kind
of PII, tuned on held-out documents, selects the spans to redact.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exists,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
)

from tickflow.llm.corpus import bounded_sample, pack_rows, row_key, unpack_rows
from tickflow.llm.pii_candidates import KINDS, generate_candidates
from tickflow.llm.spans import drop_contained_spans
from tickflow.llm.staging import ScratchTables

MAX_LABELLED_DOCUMENTS = 20_000

# One in this many labelled documents is held out from training, for calibration.
_CALIBRATION_SHARE = 3

# Boosting runs a job per tree level, so over-partitioning the sample only adds overhead.
_EXAMPLES_PER_TASK = 200_000

_DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Detector:
    """A calibrated gradient-boosted tree model with a probability threshold for each PII kind."""

    scorer: PipelineModel
    thresholds: Mapping[str, float]

    def save(self, path: str) -> None:
        """Write the detector to a new directory."""
        self.scorer.save(f"{path}/scorer")
        thresholds_df = SparkSession.active().createDataFrame(
            list(self.thresholds.items()), "kind string, threshold double"
        )
        thresholds_df.coalesce(1).write.parquet(f"{path}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a detector written by ``save``."""
        thresholds = dict(spark.read.parquet(f"{path}/thresholds").collect())
        return cls(PipelineModel.load(f"{path}/scorer"), thresholds)


def train_detector(
    labelled_docs: DataFrame,
    max_documents: int = MAX_LABELLED_DOCUMENTS,
    trees: int = 15,
    max_depth: int = 4,
    recall_weight: float = 2.0,
) -> Detector:
    """Fit a detector on at most ``max_documents`` labelled documents, sampled by hash.

    Each document has ``doc_id``, ``text`` and ``spans``: an array of ``(kind, start, end)`` covering
    all its PII, null or empty if there is none. A candidate is positive if its intersection over
    union with a span of the same kind is at least 0.8. Each threshold maximises the F-beta score
    with beta = ``recall_weight``; kinds without held-out positives default to 0.5. Raises
    ``ValueError`` if the training or held-out split lacks positive or negative examples.
    """
    with ScratchTables(labelled_docs.sparkSession, "pii-training") as scratch:
        sampled_docs = bounded_sample(
            labelled_docs.select("doc_id", "text", "spans"), max_documents
        )
        examples = scratch.write(_build_training_examples(scratch.write(sampled_docs)))
        class_counts = [
            row["count"]
            for row in examples.groupBy("held_out", "label").count().collect()
        ]
        if len(class_counts) < 4:
            raise ValueError(
                "too few labelled documents to learn from and to calibrate on"
            )
        vectors = _with_feature_vectors(
            examples.coalesce(1 + sum(class_counts) // _EXAMPLES_PER_TASK)
        )
        train = vectors.where(~col("held_out"))
        held_out = vectors.where("held_out")
        gbt_model = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
        ).fit(train)
        gbt_model.setProbabilityCol("odds")
        calibrator = IsotonicRegression(
            featuresCol="odds", featureIndex=1, predictionCol="probability"
        )
        scorer = PipelineModel(
            [gbt_model, calibrator.fit(gbt_model.transform(held_out))]
        )
        return Detector(
            scorer, _tune_thresholds(scorer.transform(held_out), recall_weight)
        )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return one row per span to redact: all base spans, plus candidates that meet their threshold.

    The output columns are ``key``, ``doc_id``, ``kind``, ``start``, ``end``, ``base`` and
    ``probability``. Spans contained in another selected span are dropped.

    Null and empty texts have no spans, and texts are scanned in full regardless of length.
    Duplicate rows are reported once, and rows with a null or shared id are distinguished by their
    text. Other columns are ignored. Empty input produces empty output.
    """
    scored = detector.scorer.transform(_with_feature_vectors(generate_candidates(docs)))
    thresholds = create_map(
        *(lit(item) for pair in detector.thresholds.items() for item in pair)
    )
    selected = scored.where(
        col("base") | (col("probability") >= thresholds[col("kind")])
    )
    spans = selected.select(
        "key", "key.doc_id", "kind", "start", "end", "base", "probability"
    )
    return drop_contained_spans(spans, KINDS)


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span from ``find_personal_data`` in ``docs`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null texts and all other columns are
    unchanged.
    """
    span_struct = struct("start", "end", "kind")
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_list(span_struct)).alias("spans")
    )

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans_with_tags, texts.to_pylist(), span_lists.to_pylist()),
            pa.string(),
        )

    joined = pack_rows(docs, key=row_key()).join(spans_by_key, "key", "left")
    return unpack_rows(joined, text=redact_batch("row.text", "spans"))


def _replace_spans_with_tags(
    text: str | None, spans: Iterable[dict] | None
) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _with_feature_vectors(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("features", array_to_vector("features"))


def _build_training_examples(labelled_docs: DataFrame) -> DataFrame:
    start, end = col("start"), col("end")

    def matches_candidate(span):
        intersection = least(end, span["end"]) - greatest(start, span["start"])
        union = greatest(end, span["end"]) - least(start, span["start"])
        return (span["kind"] == col("kind")) & (5 * intersection >= 4 * union)

    ground_truth = labelled_docs.select(row_key().alias("key"), "spans")
    return (
        generate_candidates(labelled_docs)
        .join(ground_truth, "key")
        .select(
            "kind",
            "features",
            coalesce(exists("spans", matches_candidate), lit(False))
            .cast("double")
            .alias("label"),
            (pmod(F.hash("key"), lit(_CALIBRATION_SHARE)) == 0).alias("held_out"),
        )
    )


def _tune_thresholds(held_out: DataFrame, recall_weight: float) -> dict[str, float]:
    """Find the threshold that maximises F-beta for each kind, midway between two probability bins."""
    histogram = held_out.groupBy("kind", F.round("probability", 3).alias("level")).agg(
        F.sum("label").alias("right"), count("*").alias("all")
    )
    thresholds = dict.fromkeys(KINDS, _DEFAULT_THRESHOLD)
    for kind, bins in (
        histogram.toPandas().sort_values("level", ascending=False).groupby("kind")
    ):
        true_positives = bins["right"].cumsum().to_numpy()
        predicted_positives = bins["all"].cumsum().to_numpy()
        if true_positives[-1]:
            best_index = np.argmax(
                true_positives
                / (recall_weight**2 * true_positives[-1] + predicted_positives)
            )
            probabilities = np.append(bins["level"], 0.0)
            thresholds[kind] = (
                float(probabilities[best_index] + probabilities[best_index + 1]) / 2
            )
    return thresholds
