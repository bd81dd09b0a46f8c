import random

import pyarrow as pa
import pytest

from clickmill.llm import decontamination
from clickmill.llm.decontamination import drop_contaminated, find_leaks
from clickmill.llm.templates import LITERAL, NAME, NUMBER, UNIT, template_tokens
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)

# Synthetic question with fictional names.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {}. Later {} walks another {} {} back home while {} "
    "waits. How far does {} walk in all?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Mary", "3.5", "km", "Tom", "Mary", "2", "km", "Tom", "Mary"
)
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Li Wei", "twelve", "miles", "Ana", "Li Wei", "1,200", "miles", "Ana", "Li Wei"
)
INCONSISTENTLY_RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", "3", "km", "Bob", "Cid", "2", "miles", "Dan", "Eve"
)
PASSAGE = generate_text("item", 40)
SHORT_QUESTION = "name the largest rocky planet"


def benchmark(spark, *extra_items):
    items = [
        (1, QUESTION),
        (2, PASSAGE),
        (3, SHORT_QUESTION),
        (4, "7 + 5?"),
        (5, None),
        (6, ""),
        *extra_items,
    ]
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_numbers_names_and_units_become_typed_slots():
    tokens = template_tokens(
        pa.array(["The boy Mary-Ann Lee ran 3.5km, a mile, for $4", ""])
    )
    expected_kinds = [
        LITERAL,
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        LITERAL,
        UNIT,
        NUMBER,
    ]
    assert tokens.kinds.tolist() == expected_kinds


@pytest.mark.parametrize("limits", [None, "nothing_fits"])
def test_flags_only_copied_and_reparameterised_items(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    words = PASSAGE.split()
    expected = {
        f"{generate_text(1, 50)}. {QUESTION} {generate_text(2, 50)}": ([1], False),
        f"Exercise: {RENAMED_QUESTION}": ([1], True),
        QUESTION.upper().replace(" ", "!!\n"): ([1], False),
        " ".join(words[:20] + ["typo"] + words[21:]): ([2, 7], False),
        " ".join(words[5:18]): ([2, 7], False),
        f"{generate_text('long', 150_000)} {SHORT_QUESTION}, {RENAMED_QUESTION}": (
            [1, 3],
            True,
        ),
        INCONSISTENTLY_RENAMED_QUESTION: ([], False),
        " ".join(words[5:17]): ([], False),
        "Is 7 + 5? the same as 8 + 4?": ([4], False),
        "Is 9 + 3? the same as 8 + 4?": ([], False),
        generate_text(3, 500): ([], False),
        "": ([], False),
        None: ([], False),
    }
    docs = with_clashing_columns(documents(spark, expected))
    actual_rows = find_leaks(
        docs, benchmark(spark, (7, PASSAGE), (7, PASSAGE))
    ).collect()
    assert {
        row.text: (row.leaked_items, row.reparameterised) for row in actual_rows
    } == expected
    assert all(has_clashing_columns(row) for row in actual_rows)
    assert all(row.contaminated == bool(row.leaked_items) for row in actual_rows)


def test_detects_items_with_many_slots_and_few_literals(spark):
    # Synthetic questions with fictional names.
    distance_template = "{} ran {} {} on {} and {} {} on {}. How far did she run?"
    distance_item = distance_template.format(
        "Mary", 3, "km", "Monday", 5, "km", "Tuesday"
    )
    payment_item = "Mary paid $5 and Tom paid $7. How much did they pay?"
    debt_item = "Ana owes Bob $4 and Cid $9"
    numbers = [str(number) for number in range(100_000, 105_000)]
    mean_item = f"Find the mean of {', '.join(numbers)}"
    expected = {
        distance_item: ([10], 16, False),
        f"{generate_text(1, 30)}. {distance_item.upper()} {generate_text(2, 30)}": (
            [10],
            16,
            False,
        ),
        distance_template.format(
            "Li Wei", 8, "miles", "Friday", 2, "miles", "Sunday"
        ): ([10], 16, True),
        distance_template.format("Ada", 8, "km", "Ada", 8, "miles", "Ada"): (
            [],
            0,
            False,
        ),
        payment_item: ([11], 14, False),
        debt_item: ([12], 9, False),
        f"Today {debt_item} 2 times": ([12], 9, False),
        "Eve owes Dan $1 and Tom $2": ([], 0, False),
        "Ana owes Bob $4": ([], 0, False),
        "and Cid $9": ([], 0, False),
        mean_item: ([13], 5004, False),
        mean_item.replace(" 1", " 2"): ([13], 5004, True),
        f"Find the mean of {', '.join(map(str, range(20)))}": ([13], 24, True),
        ", ".join(numbers[9:22]): ([13], 13, False),
        ", ".join(numbers[9:21]): ([], 0, False),
        ", ".join(map(str, range(1000, 30_000))): ([], 0, False),
    }
    items = benchmark(
        spark, *enumerate([distance_item, payment_item, debt_item, mean_item], 10)
    )
    docs = documents(spark, expected).coalesce(1)
    leak_columns = ("leaked_items", "leaked_tokens", "reparameterised")
    actual_rows = find_leaks(docs, items).select("text", *leak_columns).collect()
    assert {row.text: row[1:] for row in actual_rows} == expected
    clean_texts = {
        text for text, (leaked_items, _, _) in expected.items() if not leaked_items
    }
    assert {row.text for row in drop_contaminated(docs, items).collect()} == clean_texts


def test_detects_copies_regardless_of_slot_positions(spark):
    def generate_item(seed, offset):
        rng = random.Random(seed)
        tokens = [
            f"{word}{'q' * seed}" for word in generate_text(seed, seed % 8).split()
        ]
        tokens += [str(100 * seed + offset + i) for i in range(rng.randint(1, 30))]
        rng.shuffle(tokens)
        return ", ".join(tokens)

    items = [(seed, generate_item(seed, 0)) for seed in range(200)]
    expected = {text: ([seed], text.count(",") + 1) for seed, text in items}
    for seed, text in items:
        expected[generate_item(seed, 50)] = expected[text] if seed % 8 >= 4 else ([], 0)
    actual_df = find_leaks(
        documents(spark, expected),
        create_local_dataframe(spark, items, "item_id bigint, text string"),
    )
    assert {
        row.text: (row.leaked_items, row.leaked_tokens) for row in actual_df.collect()
    } == expected


def test_filters_rows_independently_with_duplicate_or_null_ids(spark):
    null_id_item = generate_text("nameless", 30)
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (2, None)]
    rows = [*clean_rows, (1, QUESTION), (None, PASSAGE), (3, null_id_item)]
    docs = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, (None, null_id_item)))
    assert clean_df.dtypes == docs.dtypes
    assert sorted(map(str, clean_rows)) == sorted(
        str(tuple(row[:2])) for row in clean_df.collect()
    )


def test_duplicate_items_are_matched_once_and_all_reported(spark, monkeypatch):
    original_judge = decontamination._judge
    hit_counts = []

    def judge_spy(hits, matching):
        hit_counts.append(hits.count())
        return original_judge(hits, matching)

    monkeypatch.setattr(decontamination, "_judge", judge_spy)
    duplicate_items = [(item_id, PASSAGE) for item_id in range(10, 500)]
    row = find_leaks(
        documents(spark, [PASSAGE]), benchmark(spark, *duplicate_items)
    ).first()
    assert row.leaked_items == [2, *range(10, 500)]
    assert hit_counts == [
        len(PASSAGE.split()) - decontamination.DEFAULT_MATCHING.window + 1
    ]


def test_empty_inputs_produce_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), benchmark(spark).limit(0)
        ).count()
        == 1
    )
