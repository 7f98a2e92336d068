"""Classify posts as bullish, bearish or neutral with naive Bayes on unigrams and bigrams."""

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    nanvl,
    struct,
    when,
)

from tickflow.functions.clock import DAY, HOUR
from tickflow.models.evaluation import write_metrics, training_size
from tickflow.operators.tagging import get_latest_posts
from tickflow.series.blocks import with_running_aggregates
from tickflow.storage import files
from tickflow.storage.workspace import materialize

# A token is a word or a single symbol such as an emoji. A bigram is two consecutive tokens.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\p{So}"
_BIGRAM_PATTERN = "(?<![^ ])(?=([^ ]+ [^ ]+))"
_NUM_FEATURES = 2**17

# The title usually carries the sentiment, so it is repeated in uppercase for extra weight.
_TERMS_SQL = f"""
SELECT *, concat(split(words, ' '), regexp_extract_all(words, '{_BIGRAM_PATTERN}')) AS terms
FROM (SELECT *, array_join(regexp_extract_all(text, r'{_TOKEN_PATTERN}', 0), ' ') AS words
      FROM (SELECT *, concat_ws(' ', upper(title), lower(title), lower(selftext)) AS text
            FROM __THIS__))
"""


def classify_posts(posts: DataFrame, labels: DataFrame, model_dir: str) -> DataFrame:
    """Train on the oldest 80% of the labelled posts and predict the sentiment of every post.

    The model and its test accuracy are saved under ``model_dir``, which must be new. The ``split``
    column marks each post as ``train``, ``test`` or ``unlabelled``.
    """
    latest_posts = get_latest_posts(posts, "title", "selftext", "created_utc")
    splits = _split_by_time(
        latest_posts.select("post_id", "created_utc").join(labels, "post_id")
    )
    examples = materialize(
        latest_posts.join(splits, "post_id", "left").select(
            "post_id",
            coalesce("split", lit("unlabelled")).alias("split"),
            col("sentiment").alias("label"),
            "title",
            "selftext",
        ),
        "sentiment-examples",
    )
    train_set = examples.filter(col("split") == "train")
    sentiments = sorted(train_set.agg(collect_set("label")).first()[0])
    files.make_folder(posts.sparkSession, model_dir)
    if sentiments:
        _fit(train_set, sentiments).save(f"{model_dir}/model")
    predict = load_predictor(posts.sparkSession, model_dir)
    scored = predict(examples).select("post_id", "split", "label", "predicted")
    accuracy = avg((col("predicted") == col("label")).cast("double"))
    test_set = scored.filter(col("split") == "test")
    write_metrics(test_set, {"rows": count("*"), "accuracy": accuracy}, model_dir)
    return scored


def load_predictor(
    spark: SparkSession, model_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Load the model saved by ``classify_posts`` as a function that adds ``predicted``.

    Predictions are null if there was no training data.
    """
    if files.exists(spark, f"{model_dir}/model"):
        return PipelineModel.load(f"{model_dir}/model").transform
    if not files.exists(spark, model_dir):
        raise FileNotFoundError(model_dir)
    return lambda posts: posts.withColumn("predicted", lit(None).cast("string"))


def _split_by_time(labelled: DataFrame) -> DataFrame:
    """Return a chronological train/test split as ``(post_id, sentiment, split)``.

    Row numbers are computed in time blocks to avoid a global sort.
    """
    with_sort_key = materialize(
        labelled.withColumn("age", struct("created_utc", "post_id")), "sentiment-labels"
    )
    seconds = nanvl(col("age.created_utc"), lit(float("inf")))
    blocks = [floor(seconds / width.total_seconds()) for width in (HOUR, 30 * DAY)]
    numbered = with_running_aggregates(
        with_sort_key, [], "age", blocks, {"position": (F.sum, lit(1))}
    )
    split = when(
        col("position") <= training_size(with_sort_key.count()), "train"
    ).otherwise("test")
    return numbered.select("post_id", "sentiment", split.alias("split"))


def _fit(train_set: DataFrame, sentiments: list[str]) -> PipelineModel:
    """Fit a pipeline that reads ``title`` and ``selftext`` and adds ``predicted``."""
    stages = [
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="class"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=sentiments),
    ]
    label_index = array_position(lit(sentiments), col("label")) - 1
    return Pipeline(stages=stages).fit(
        train_set.withColumn("class", label_index.cast("double"))
    )
