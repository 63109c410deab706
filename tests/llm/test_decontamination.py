"""Benchmark decontamination tests. The questions and the people in them are fictional."""

import random
import re
from collections import Counter

import pytest

from candlemill.execution import create_local_dataframe
from candlemill.llm import jobs
from candlemill.llm.benchmark_windows import (
    deduplicate_items,
    select_distinctive_windows,
)
from candlemill.llm.decontamination import (
    build_contamination_report,
    decontaminate,
    find_leaks,
)
from candlemill.llm.tables import SCHEMAS, read_table
from candlemill.settings import BLOCK_ROWS, BROADCAST_ROWS
from tests.builders import session_settings
from tests.llm.corpora import (
    collect_by_key,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to school and meets {} on the way home. If {} then turns back with {} bag, "
    "how many {} are left for {} to walk?"
).format
BENCHMARK_ITEM = QUESTION_TEMPLATE(
    "Ann", 12, "miles", "Bob", "Ann", "her", "miles", "Bob"
)
TEMPLATE_VARIANT = QUESTION_TEMPLATE(
    "Mary Jo", "twenty-two", "km", "Li", "Mary Jo", "her", "kilometres", "Li"
)
SHORT_ITEM = "What is 17 times 23?"
INSTRUCTION = (
    "Read the following question from the Harbour exam with great care, think about it for two "
    "minutes, and then write down nothing but the final answer."
)
CASES = {
    "copied": (BENCHMARK_ITEM, ["verbatim"]),
    "in capitals": (BENCHMARK_ITEM.upper().replace(" ", "\n"), ["verbatim"]),
    "a long part": (" ".join(BENCHMARK_ITEM.split()[:15]), ["verbatim"]),
    "other values": (
        QUESTION_TEMPLATE(
            "Tom", "1,250.5", "metres", "Eve", "Tom", "his", "metres", "Eve"
        ),
        ["reparameterised"],
    ),
    "values of several words": (TEMPLATE_VARIANT, ["reparameterised"]),
    "twice with different values": (
        f"{BENCHMARK_ITEM} {TEMPLATE_VARIANT}",
        ["verbatim", "reparameterised"],
    ),
    "roles mixed up": (
        QUESTION_TEMPLATE("Tom", 3, "yards", "Eve", "Eve", "her", "yards", "Tom"),
        [],
    ),
    "one name for two": (
        QUESTION_TEMPLATE("Tom", 3, "yards", "Tom", "Tom", "his", "yards", "Tom"),
        [],
    ),
    "units that disagree": (
        QUESTION_TEMPLATE("Tom", 3, "yards", "Eve", "Tom", "his", "hours", "Eve"),
        [],
    ),
    "a short item": ("What is 4 times 9?", ["reparameterised"]),
    "a common phrase": ("to school and meets Bob on the way home", []),
    "only slots": ("Ann, 12, Bob, 3, Eve, 4, Tom, 5, Jo, 6, Li, 7, Al, 8", []),
}


def make_benchmark(spark, rows=((1, BENCHMARK_ITEM), (2, SHORT_ITEM))):
    return create_local_dataframe(spark, rows, SCHEMAS["benchmark"])


@pytest.fixture(scope="module")
def texts():
    return [
        f"é {generate_text(1, 30)}. {passage} {generate_text(2, 30)}"
        for passage, _ in CASES.values()
    ]


@pytest.fixture(scope="module")
def report(spark, texts):
    return collect_by_key(
        build_contamination_report(make_documents(spark, texts), make_benchmark(spark))
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_and_classifies_leaks(report, case):
    row = report[list(CASES).index(case)]
    assert [leak.kind for leak in row.leaks] == CASES[case][1]
    assert row.contaminated == bool(CASES[case][1])


def test_leak_includes_span_and_item_id(report, texts):
    (leak,) = report[4].leaks
    assert texts[4][leak.start : leak.end] == TEMPLATE_VARIANT.rstrip("?")
    assert (leak.item_id, leak.coverage, leak.consistency) == (1, 1.0, 1.0)


def test_detects_reparameterised_question_from_long_item(spark):
    passages = [
        TEMPLATE_VARIANT,
        CASES["roles mixed up"][0],
        " ".join(TEMPLATE_VARIANT.split()[:14]),
    ]
    docs = make_documents(
        spark,
        [
            f"{generate_text(1, 30)}. {passage} {generate_text(2, 30)}"
            for passage in passages
        ],
    )
    (leak,) = find_leaks(
        docs, make_benchmark(spark, [(1, f"{BENCHMARK_ITEM} {generate_text(4, 70)}")])
    ).collect()
    assert (leak.doc_id, leak.kind, leak.consistency) == (0, "reparameterised", 1.0)
    assert leak.coverage < 0.4


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_leak = f"{generate_text(3, 300_000)} {BENCHMARK_ITEM}"
    rows = [
        (1, None),
        (2, ""),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (3, "same"),
        (3, "same"),
        (3, BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (3, BENCHMARK_ITEM), (4, long_leak)])
    )
    items = make_benchmark(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (5, None),
            (6, ""),
            (7, "same"),
        ],
    )
    items = with_conflicting_columns(items, "doc_id")
    report = build_contamination_report(docs, items).collect()
    actual = Counter((*row[:2], *(leak.kind for leak in row.leaks)) for row in report)
    expected_clean = {
        (1, False): 1,
        (2, False): 1,
        (None, False): 1,
        (3, False, "short"): 2,
    }
    assert actual == expected_clean | {
        (i, True, "verbatim"): n for i, n in [(None, 1), (3, 2), (4, 1)]
    }
    clean_rows = decontaminate(docs, items).collect()
    assert Counter(row.text for row in clean_rows) == {
        None: 1,
        "": 1,
        "clean": 1,
        "same": 2,
    }
    assert preserves_conflicting_columns(clean_rows)


def test_short_item_is_reported_without_flagging_contamination(spark):
    docs = make_documents(spark, ["They asked: who wrote Hamlet?", "Who wrote Faust?"])
    report = collect_by_key(
        build_contamination_report(
            docs, make_benchmark(spark, [(9, "Who wrote Hamlet?")])
        )
    )
    assert [leak[:4] for leak in report[0].leaks] == [(12, 28, 9, "short")]
    assert not (report[0].contaminated or report[0].item_ids or report[1].leaks)


@pytest.fixture(scope="module")
def instructed():
    """Return items sharing an instruction: 100 distinct questions and 100 numeric variants of one."""
    format_question = (
        "If one crate holds {} pears and another {}, how many are there?".format
    )
    questions = [generate_text(n, 12) for n in range(100)] + [
        format_question(n, n + 200) for n in range(100)
    ]
    return [f"{INSTRUCTION} {question}" for question in questions]


@pytest.mark.parametrize("settings", [{}, {BROADCAST_ROWS: "9", BLOCK_ROWS: "50"}])
def test_shared_instruction_alone_is_not_a_leak(spark, instructed, settings):
    variant = instructed[100].replace(" 0 ", " 777 ").replace("200", "888")
    leaked = [
        instructed[7],
        instructed[7].removeprefix(INSTRUCTION),
        instructed[157],
        variant,
    ]
    passages = [*leaked, *[instructed[7]] * 60, *[INSTRUCTION] * 40]
    texts = [
        f"{generate_text(n, 20)}. {text} {generate_text(2 * n, 20)}"
        for n, text in enumerate(passages, 500)
    ]
    with session_settings(spark, settings):
        leaks = find_leaks(
            make_documents(spark, texts), make_benchmark(spark, enumerate(instructed))
        )
        actual = sorted(leaks.select("doc_id", "item_id", "kind").collect())
    expected = {2: (157, "verbatim"), 3: (100, "reparameterised")}
    assert actual == [(n, *expected.get(n, (7, "verbatim"))) for n in range(64)]


def test_distinctive_windows_limit_join_fanout_and_cover_all_items(spark, instructed):
    windows = select_distinctive_windows(
        deduplicate_items(make_benchmark(spark, enumerate(instructed))), 8, 4, 3
    )
    rows = windows.select("key", "item_hash").collect()
    assert max(Counter(row.key for row in rows).values()) <= 3
    assert len({row.item_hash for row in rows}) == len(instructed)


def test_reparameterised_leaks_match_regex_search(spark):
    rng = random.Random(1)
    names = ["Eve", "Tom", "Kim", "Joe"]

    def fill_template(template, name_a, name_b, repeat_a, repeat_b):
        return template.format(name_a, rng.randrange(99), name_b, repeat_a, repeat_b)

    templates = [
        " {} ".join(generate_text(10 * n + i, 3) for i in range(6)) for n in range(12)
    ]
    names_per_doc = [
        rng.sample(names, 2) * 2 if n % 2 else rng.choices(names, k=4)
        for n in range(80)
    ]
    texts = [
        f"{generate_text(-1, 9)} {fill_template(rng.choice(templates), *doc_names)}"
        for doc_names in names_per_doc
    ]
    items = [
        fill_template(template, "Ann", "Bob", "Ann", "Bob")
        for template in templates[:8]
    ]
    slot_patterns = ("([A-Z][a-z]+)", r"\d+", r"(?!\1 )([A-Z][a-z]+)", r"\1", r"\2")
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, template in enumerate(templates[:8])
        if re.search(template.format(*slot_patterns), text)
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert (
        15 < len(expected) < 45
        and sorted(leaks[["doc_id", "item_id"]].collect()) == expected
    )


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        decontaminate(
            make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_job_matches_substring_search(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    actual = collect_by_key(jobs.benchmark_contamination(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert actual[doc.doc_id].item_ids == sorted(
            i.item_id for i in items if i.text in doc.text
        )
    assert any(row.contaminated for row in actual.values())
