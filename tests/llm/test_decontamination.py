"""Tests for benchmark contamination detection with copied, re-parameterised, inconsistently substituted or absent items."""

from nightrate.llm import queries
from nightrate.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.texts import EDGE_CASE_ROWS, deduplicate_by_id, random_text
from tests.support import collect_sorted_rows

# All benchmark items in this module are synthetic.
WORD_PROBLEM_TEMPLATE = "{} walks {} {} to school, and {} walks {} {} more. How far does {} walk on the way back home with {}?"
BENCHMARK_ITEM = WORD_PROBLEM_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 2, "miles", "Tom", "Ann"
)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (2, random_text(2, 40)),
    (3, "name the largest of all moons"),
    (4, "x"),
    (5, None),
]
BENCHMARK += [
    (6, ""),
    (7, "1 a Bob 2 m Eve 3 km Ida 4 kg Max 5 g Zoe 6"),
    (None, random_text(8, 20)),
]


def test_detects_leaks_by_template_match(corpus, table, both_plans):
    passages = {
        1: BENCHMARK_ITEM,
        2: BENCHMARK_ITEM.upper().replace(",", "\n"),
        3: WORD_PROBLEM_TEMPLATE.format(
            "Mary Lou",
            "1,250.5",
            "km",
            "Émile",
            "twenty-one",
            "km",
            "Mary Lou",
            "Émile",
        ),
        4: WORD_PROBLEM_TEMPLATE.format(
            "Mary", 7, "km", "Emil", 9, "km", "Ruth", "Otto"
        ),
        5: WORD_PROBLEM_TEMPLATE.format(
            "Mary", 7, "km", "Mary", 9, "km", "Mary", "Mary"
        ),
        6: random_text(2, 20),
        7: random_text(2, 12),
        8: "Name the largest of all moons!",
        9: "name the largest of all",
        10: "9 a Kim 8 m Lee 7 km Joe 6 kg Sam 5 g Uma 4",
        11: f"{BENCHMARK_ITEM} " * 300,
        12: random_text(8, 20),
    }
    rows = [
        (
            doc_id,
            f"{random_text(100 + doc_id, 500)} {passage} {random_text(200 + doc_id, 9)}",
        )
        for doc_id, passage in passages.items()
    ]
    assert collect_sorted_rows(
        find_leaks(
            corpus(rows + rows[:1] + EDGE_CASE_ROWS),
            table("item_id long, text string", BENCHMARK),
        )
    ) == [
        (1, 1, 24, 1.0, False),
        (2, 1, 24, 1.0, False),
        (3, 1, 24, 1.0, True),
        (6, 2, 20, 0.5, False),
        (8, 3, 6, 1.0, False),
        (11, 1, 24, 1.0, False),
        (12, None, 20, 1.0, False),
    ]


def test_detects_items_with_mostly_numbers_units_or_names(corpus, table, both_plans):
    time_template = (
        "Add {} hours {} minutes to {} hours {} minutes. What is the total time?"
    )
    items = {
        1: time_template.format(3, 45, 2, 30),
        2: "What is 12 + 7 * (3 - 5) / 2 - 48 / 6?",
        3: "1 a Bob 2 m Eve 3 km Ida 4 kg Max 5 g Zoe 6",
        4: "2, 3, 5, 7, 11, 13",
    }
    passages = {
        **items,
        5: time_template.format(6, 10, 1, 55),
        6: items[3].upper(),
        7: "What is 13 + 8 * (4 - 6) / 3 - 49 / 7?",
        8: "2, 3, 5, 7, 11, 14",
        9: "30 minutes. What is the total time?",
    }
    rows = [
        (
            doc_id,
            f"{random_text(100 + doc_id, 50)} 17 {passage} 18 {random_text(200 + doc_id, 9)}",
        )
        for doc_id, passage in passages.items()
    ]
    assert collect_sorted_rows(
        find_leaks(corpus(rows), table("item_id long, text string", items.items()))
    ) == [
        (1, 1, 15, 1.0, False),
        (2, 2, 9, 1.0, False),
        (3, 3, 16, 1.0, False),
        (4, 4, 6, 1.0, False),
        (5, 1, 10, 10 / 15, True),
        (6, 3, 16, 1.0, False),
    ]


def test_empty_inputs_flag_no_documents(corpus, table):
    flagged_df = flag_contaminated(
        corpus(EDGE_CASE_ROWS), table("item_id long, text string", [])
    )
    assert collect_sorted_rows(flagged_df) == [
        (doc_id, False, 0, 0, 0.0)
        for doc_id in sorted(deduplicate_by_id(EDGE_CASE_ROWS))
    ]
    assert (
        flag_contaminated(
            corpus([]), table("item_id long, text string", BENCHMARK)
        ).collect()
        == []
    )


def test_contamination_query_matches_substring_search(spark, small):
    items = [row.text.lower() for row in small.read("benchmark").collect()]
    documents = small.read("documents").collect()
    expected = sorted(
        (row.doc_id, any(item in row.text.lower() for item in items))
        for row in documents
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, small.root), "doc_id", "contaminated"
        )
        == expected
    )
