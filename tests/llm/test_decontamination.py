"""Tests for detecting verbatim and templated benchmark leaks. All questions are synthetic."""

from functools import partial

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    count_shuffled_documents,
    make_document,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)
from tickflow.llm import decontamination, joins
from tickflow.llm.bloom import BloomFilter
from tickflow.llm.corpus import read_table
from tickflow.llm.decontamination import decontaminate, find_leaks, flag_contamination
from tickflow.llm.queries import contaminated_documents
from tickflow.llm.staging import materialize_result

QUESTION_TEMPLATE = "{0} walks {2} to meet {1} and then {4} rides {3} back home, so how far did {5} travel?"
QUESTION = QUESTION_TEMPLATE.format(
    "Ada", "Ben", "3 km", "1,200.5 metres", "Ada", "Ada"
)
SHORT_QUESTION = "which of these is the largest moon of all"
NUMBER_SEQUENCE = " ".join(map(str, range(10, 30)))


@pytest.fixture
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (None, NUMBER_SEQUENCE),
        (4, "too short"),
        (5, None),
    ]
    return spark.createDataFrame(items, "item_id bigint, text string")


def collect_leaks(spark, items: list[str], texts: list[str]):
    """Return the benchmark matches after padding each text with ten filler words on both sides."""
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id bigint, text string"
    )
    docs = make_documents_df(
        spark,
        make_documents(
            f"{make_text(1, 10)}. {text} {make_text(2, 10)}" for text in texts
        ),
    )
    columns = "doc_id", "item_id", "first_token", "matched_tokens", "changed_slots"
    return find_leaks(docs, benchmark).select(*columns)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_flags_template_variants_but_not_near_misses(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    changed_slots_by_leak = {
        QUESTION: 0,
        QUESTION.upper(): 0,
        QUESTION.lower().replace(" ", " |\n"): 0,
        QUESTION_TEMPLATE.format(
            "Zoë Marie", "Li", "seven miles", "40 yards", "Zoë Marie", "Zoë Marie"
        ): 6,
        QUESTION_TEMPLATE.format(
            "Ada", "Ben", "4 km", "1,200.5 metres", "Ada", "Ada"
        ): 1,
        " ".join(QUESTION.split()[:13]): 0,
        SHORT_QUESTION: 0,
        NUMBER_SEQUENCE: 0,
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Kim", "Li", "7 km", "4 km", "Max", "Noor"),
        QUESTION_TEMPLATE.format("Kim", "Kim", "7 km", "4 km", "Kim", "Kim"),
        " ".join(QUESTION.split()[:12]),
        SHORT_QUESTION.removesuffix(" all"),
        " ".join(map(str, range(50, 70))),
        "too short",
    ]
    texts = [
        f"{make_text(1, 30)}. {text} {make_text(2, 30)}"
        for text in [*changed_slots_by_leak, *clean_texts]
    ]
    flags_df = flag_contamination(
        make_documents_df(spark, make_documents(texts)), benchmark
    )
    expected = [
        (True, changed_slots) for changed_slots in changed_slots_by_leak.values()
    ] + [(False, 0)] * len(clean_texts)
    assert not uses_python_workers(flags_df)
    assert_same_rows(
        flags_df.select("doc_id", "contaminated", "changed_slots"),
        [(doc_id, *values) for doc_id, values in enumerate(expected)],
    )


def test_detects_numeric_questions_with_new_values_but_not_number_tables(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    list_templates = ["Find the mean of {}", "{} have which median?", "total {}"]
    other_numbers = " ".join(map(str, range(50, 70)))
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 45),
        *(template.format(NUMBER_SEQUENCE) for template in list_templates),
    ]
    texts = [
        race_template.format("Max", 6, 40, "Eva", 9, 50),
        *(template.format(other_numbers) for template in list_templates),
        race_template.format("Max", 6, 40, "Max", 9, 50),
        other_numbers,
    ]
    expected = [(0, 0, 10, 18, 6), (1, 1, 10, 24, 20), (2, 2, 10, 23, 20)]
    assert_same_rows(collect_leaks(spark, items, texts), expected)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_short_items_require_verbatim_match(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    question = "When did Martin Luther King win the Nobel Peace Prize?"
    passage = "did Ada Mary Stone not meet Ben Lee Hart in the Old Town Hall"
    items = [question, "Who wrote Hamlet?", f"Why {passage} on a rainy day?"]
    texts = [
        *(
            question,
            question.lower(),
            question.upper(),
            f"New York asks: Quiz {question}",
        ),
        f"{make_text('long', 100_000)} who wrote\nHamlet",
        passage,
        *(
            question.replace("Peace", "Physics"),
            "Who wrote Faust?",
            question.removesuffix(" Prize?"),
        ),
    ]
    expected = [
        (0, 0, 10, 6, 0),
        (1, 0, 10, 10, 0),
        (2, 0, 10, 10, 0),
        (3, 0, 12, 6, 0),
    ]
    expected += [(4, 1, 100_010, 3, 0), (5, 2, 10, 8, 0)]
    assert_same_rows(collect_leaks(spark, items, texts), expected)


def test_slot_values_of_different_length_do_not_split_match(spark):
    prefix = "A baker sold all the bread in the shop for"
    suffix = "and wants to know how much each loaf cost"
    bread_template = f"{prefix} {{}} {suffix}"
    pens_template = "if a box holds {} pens how many fit in a crate"
    items = [bread_template.format("20 dollars"), pens_template.format(12)]
    texts = [
        bread_template.format("twenty-five dollars"),
        bread_template.format("two hundred and\nsix euros"),
        bread_template.format("3 dollars 50 cents"),
        bread_template.format("nothing"),
        pens_template.format("Forty-two"),
        pens_template.format("3 million"),
        bread_template.format(make_text("between", 40)),
        f"{suffix} {prefix}",
    ]
    expected = [
        (0, 0, 10, 21, 1),
        (1, 0, 10, 21, 2),
        (2, 0, 10, 21, 2),
        (3, 0, 10, 19, 0),
    ]
    expected += [(4, 1, 10, 12, 1), (5, 1, 10, 12, 1)]
    assert_same_rows(collect_leaks(spark, items, texts), expected)


def test_flags_sample_documents_with_13_gram_benchmark_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set:
        words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        return set(zip(*(words[offset:] for offset in range(13))))

    items = collect_records(read_table(spark, sample_dir, "benchmark"))
    benchmark_ngrams = set().union(*(extract_ngrams(item["text"]) for item in items))
    rows = collect_records(read_table(spark, sample_dir, "documents"))
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flags_df = contaminated_documents(spark, sample_dir)
    assert_same_rows(flags_df.select("doc_id", "contaminated"), expected)


def test_handles_long_texts_and_edge_case_rows(spark, benchmark):
    rows = make_documents(
        [f"{make_text('long', 200_000)} {QUESTION}"]
    ) + make_edge_case_documents(QUESTION)
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    leaks_df = find_leaks(docs, benchmark).select("doc_id", "item_id", "first_token")
    assert_same_rows(
        leaks_df, [(0, 1, 200_000), (None, 1, 60), (9001, 1, 61), (9002, 1, 0)]
    )
    assert_same_rows(
        flag_contamination(docs, benchmark).select("doc_id", "contaminated"),
        [(row["doc_id"], QUESTION in (row["text"] or "")) for row in rows],
    )
    decontaminated_df = decontaminate(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(
        decontaminated_df, docs.filter("text is null or text not like '%Ada%'")
    )


@pytest.mark.parametrize(
    ("blocks", "false_hits"), [(100, range(5)), (1, range(100, 201))]
)
def test_leak_removal_above_broadcast_limit_is_exact_despite_bloom_filter_saturation(
    spark, benchmark, tiny_broadcasts, large_plans, monkeypatch, blocks, false_hits
):
    monkeypatch.setattr(joins, "BloomFilter", partial(BloomFilter, max_blocks=blocks))
    clean_rows = (
        make_documents(make_text(seed, 20) for seed in range(198))
        + [make_document(None, None)] * 2
    )
    leaked_rows = (
        make_documents([QUESTION] * 300) + [make_document(None, SHORT_QUESTION)] * 200
    )
    docs = materialize_result(
        make_documents_df(spark, clean_rows + leaked_rows), "documents"
    )
    decontaminated_df = decontaminate(docs, benchmark)
    assert_same_rows(decontaminated_df, make_documents_df(spark, clean_rows))
    assert not uses_python_workers(decontaminated_df)
    # The duplicated leak is a hot key, so only the other 300 leaked rows are shuffled.
    assert count_shuffled_documents(decontaminated_df) - 300 in false_hits


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert flag_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    assert (
        decontaminate(
            make_documents_df(spark, make_documents([QUESTION])), benchmark.limit(0)
        ).count()
        == 1
    )
