"""Test text statistics against a pure Python reference, and per-group quality thresholds."""

import re
from collections import Counter

from pyspark.sql.functions import avg, col

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm.corpus import read_table
from tickflow.llm.quality import (
    fit_thresholds,
    evaluate_quality,
    filter_by_quality,
    compute_text_stats,
    sketch_signals,
)
from tickflow.llm.queries import quality_verdicts

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def tabular(seed: object) -> str:
    return make_text(seed, 80).replace(" ", " | ")


def test_sample_corpus_stats_match_brute_force_and_verdicts_agree_with_labels(
    spark, sample_dir
):
    verdicts = quality_verdicts(spark, sample_dir)
    rows = collect_records(read_table(spark, sample_dir, "documents"))
    assert_same_rows(verdicts.select("doc_id", *BASE_COLUMNS), map(brute_force, rows))

    labelled = verdicts.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    grouped_by_label = labelled.filter("not base_failed").groupBy("quality")
    pass_rates = dict(grouped_by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_base_rules_handle_boundaries_long_texts_and_edge_cases(spark):
    repeated = make_text("repeated", 25)
    texts = [
        *(
            make_text("a", 49),
            make_text("b", 50),
            "a a a",
            "a a a a",
            "x y\x1cz <é> 100%",
        ),
        *(f"{repeated} {make_text('c', count)} {repeated}" for count in (49, 50)),
        "one\n \none\r\none\n \n\none \ntwo",
        f"{make_text('long', 400_000)}\n{repeated}\n{repeated}",
    ]
    rows = make_documents(texts) + make_edge_case_documents("text")
    verdicts = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(verdicts.select("doc_id", *BASE_COLUMNS), map(brute_force, rows))
    assert verdicts.filter("kept is null or (kept and base_failed)").isEmpty()


def test_uses_source_thresholds_with_language_fallback(spark, tiny_broadcasts):
    rows = make_documents((make_text(seed, 80) for seed in range(300)), source="news")
    rows += make_documents(map(tabular, range(60)), 300, source=None)
    rows += make_documents(map(tabular, range(30)), 400, lang="de", source="tables")
    rows += make_documents(map(tabular, range(30)), 500, lang="de", source="lists")
    rows += make_documents((make_text(seed, 80) for seed in range(200)), 600, lang="fr")
    groups = [
        ("en", "news"),
        ("en", None),
        ("en", "rare"),
        ("de", "rare"),
        ("fi", "rare"),
    ]
    for doc_id, (lang, source) in enumerate(groups, 1000):
        rows += make_documents([tabular("probe")], doc_id, lang=lang, source=source)
    rejected = evaluate_quality(make_documents_df(spark, rows)).filter("not kept")
    assert {row["doc_id"] for row in collect_records(rejected)} == {1000, 1002, 1004}
    assert all("symbols" in row["outliers"] for row in collect_records(rejected))


def test_threshold_uses_source_tail_quantile_when_iqr_is_zero(spark):
    def make_text_with_duplicate_lines(seed: object, num_duplicates: int) -> str:
        lines = [make_text((seed, line), 20) for line in range(4)]
        return "\n".join([*lines, *["menu"] * (num_duplicates + 1)])

    rows = make_documents(
        (make_text_with_duplicate_lines(seed, 0) for seed in range(300)), source="news"
    )
    rows += make_documents(
        (make_text_with_duplicate_lines(seed, 3 * (seed < 30)) for seed in range(300)),
        300,
    )
    probes = [
        make_text_with_duplicate_lines("probe", 4),
        make_text_with_duplicate_lines("probe", 1),
        f"{make_text('probe', 80)} 5% EU",
    ]
    rows += make_documents(probes, 1000, source="news") + make_documents(probes, 2000)
    rejected = evaluate_quality(make_documents_df(spark, rows)).filter("not kept")
    assert_same_rows(rejected.select("doc_id", "outliers"), [(1000, "duplicate_lines")])


def test_filter_preserves_columns_and_accepts_thresholds_from_merged_sketches(spark):
    clean_rows = make_documents(make_text(seed, 80) for seed in range(60))
    rows = (
        clean_rows
        + make_documents([tabular("junk")], 100)
        + make_edge_case_documents("text")
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = docs.filter("n_chars > 100 and not doc_id <=> 100")
    assert filter_by_quality(docs).columns == docs.columns
    assert_same_rows(filter_by_quality(docs), expected)

    sketches = [
        sketch_signals(compute_text_stats(make_documents_df(spark, batch)))
        for batch in (clean_rows[:30], clean_rows[30:])
    ]
    assert_same_rows(
        filter_by_quality(docs, fit_thresholds(sketches[0].union(sketches[1]))),
        expected,
    )


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
    assert_same_rows(
        evaluate_quality(make_documents_df(spark, make_documents([None]))).select(
            "kept"
        ),
        [(False,)],
    )
