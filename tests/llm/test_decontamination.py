"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import random
import re

import pytest

from aftergale.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_alignments,
    flag_contamination,
)
from tests.llm import plain_matcher
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    vocabulary,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings

ITEMS_SCHEMA = "item_id bigint, text string"


def make_distance_question(
    cyclist="Mira", friend="Olek", far="12 miles", near="3 miles", again=None, she="she"
):
    return (
        f"{cyclist} cycles {far} to the lake, where {she} meets {friend}, who walked {near}. "
        f"How much further than {friend} did {again or cyclist} travel?"
    )


def make_apples_question(
    buyer="Mira", friend="Olek", bought="4", given="2", again=None
):
    return (
        f"{buyer} buys {bought} apples and gives {given} apples to {friend}. "
        f"How many apples does {again or buyer} have left?"
    )


SHORT_QUESTION = "Name the deepest lake on earth"
INSTRUCTION = (
    "Read the following question with care and then give your answer in a single line."
)
BENCHMARK = [
    (1, make_distance_question()),
    (2, SHORT_QUESTION),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (4, "Too short"),
    (5, None),
    (6, ""),
    (7, make_distance_question()),
    (7, make_distance_question()),
    (None, random_text(5, 20)),
    (8, make_apples_question()),
    (9, "list the longest rivers on mars"),
    (10, "Who wrote Don Quixote?"),
    (11, f"{INSTRUCTION} Why do leaves change their colour in autumn?"),
    (12, f"{INSTRUCTION} What keeps a glider in the air?"),
    (13, random_text(13, 40)),
    (14, random_text(13, 20)),
    (15, random_text(15, 5000)),
]
RESULT_COLUMNS = ["doc_id", "contaminated", "item_id", "reparameterised"]
CLEAN = (False, None, False)
# Maps each text to its expected (contaminated, item_id, reparameterised) result.
CASES = {
    f"{random_text(1, 50)} {make_distance_question()} {random_text(2, 50)}": (
        True,
        1,
        False,
    ),
    f"{random_text(3, 30_000)}\n{make_distance_question()}": (True, 1, False),
    make_distance_question()
    .lower()
    .replace(" ", "\n")
    .replace(",", ""): (True, 1, False),
    make_distance_question().upper(): (True, 1, False),
    make_distance_question("Anton", "Bea", "7.5 km", "one kilometre", she="he"): (
        True,
        1,
        True,
    ),
    f"{make_distance_question('Anton', 'Bea')} {make_distance_question('Bea', 'Cyril')}": (
        True,
        1,
        True,
    ),
    make_distance_question("Anton", "Bea", again="Cyril"): CLEAN,
    make_distance_question("Anton", "Anton"): CLEAN,
    make_distance_question(far="9 miles", near="4 hours"): CLEAN,
    make_distance_question(again="Cyril"): (True, 1, True),
    " ".join(make_distance_question().split()[3:16]): (True, 1, False),
    " ".join(make_distance_question().split()[3:15]): CLEAN,
    f"{random_text(4, 9)}. {SHORT_QUESTION}!": (True, 2, False),
    SHORT_QUESTION.replace("earth", "paper"): CLEAN,
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": (True, 3, False),
    "9 8 7 6 5 4 3 2 1 10 20 30 40 50 60": CLEAN,
    "Too short": (True, 4, False),
    "Too short to be a leak": CLEAN,
    random_text(5, 20): (True, None, False),
    make_apples_question().title(): (True, 8, False),
    make_apples_question("Mary Ann", "John Smith"): (True, 8, True),
    f"Exercise 3. Problem: {make_apples_question('John Smith', 'Bea', again='John')}": (
        True,
        8,
        True,
    ),
    make_apples_question(bought="twenty-five", given="twenty-one"): (True, 8, True),
    make_apples_question(bought="9", given="7").lower(): (True, 8, True),
    "List the longest rivers on Mars": (True, 9, False),
    f"{random_text(6, 30)} Who wrote Don Quixote? {random_text(7, 30)}": (
        True,
        10,
        False,
    ),
    "Who wrote Moby Dick?": CLEAN,
    f"{INSTRUCTION} Why do cats purr when they are stroked?": CLEAN,
    f"{INSTRUCTION} What keeps a glider in the air?": (True, 12, False),
    f"{random_text(8, 3)} {random_text(13, 22)}": (True, 14, False),
    random_text(13, 19): CLEAN,
    random_text(13, 33): (True, 13, False),
    random_text(15, 4000): (True, 15, False),
}


@pytest.mark.parametrize(
    ("session", "filter_cells"),
    [(LARGE_DATA_SETTINGS, 0), ({}, 1 << 22)],
    ids=["shuffled", "broadcast"],
)
def test_flags_contaminated_documents(spark, table, session, filter_cells):
    rows = [
        *enumerate(CASES),
        *edge_case_documents(),
        (None, SHORT_QUESTION),
        (0, "the same id, another text"),
    ]
    documents = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *rows), "item_id", "tokens"
    )
    benchmark = with_clashing_columns(table(ITEMS_SCHEMA, *BENCHMARK), "doc_id")
    expected = [
        (doc_id, *CASES.get(text, CLEAN))
        for doc_id, text in rows
        if text != SHORT_QUESTION
    ]
    with settings(spark, session):
        flagged = flag_contamination(
            documents, benchmark, MatchRules(filter_cells=filter_cells)
        )
        assert_rows(flagged.select(RESULT_COLUMNS), [*expected, (None, True, 2, False)])
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(flagged)
    )


def test_weak_matches_are_counted_but_not_flagged(table):
    texts = [
        "Too short to be a leak",
        make_distance_question("Anton", "Anton"),
        make_distance_question(),
        random_text(1, 50),
    ]
    flagged = flag_contamination(
        table(DOCUMENTS_SCHEMA, *enumerate(texts)), table(ITEMS_SCHEMA, *BENCHMARK[:7])
    )
    expected = [(0, False, 1), (1, False, 1), (2, True, 0), (3, False, 0)]
    assert_rows(flagged.select("doc_id", "contaminated", "weak_matches"), expected)


def random_question(rng: random.Random) -> str:
    subject, friend, other_name = rng.choices(
        ["Mira", "Olek", "Mary Ann", "John Smith", "John"], k=3
    )
    quantity_a, quantity_b = rng.choices(
        ["3", "12", "7.5", "twenty-five", "one hundred"], k=2
    )
    unit_a, unit_b = rng.choices(["miles", "km", "kilometres"], k=2)
    second_mention = rng.choice([subject, subject, other_name])
    questions = [
        make_distance_question(
            subject,
            friend,
            f"{quantity_a} {unit_a}",
            f"{quantity_b} {unit_b}",
            second_mention,
        ),
        make_apples_question(
            subject, friend, quantity_a, quantity_b, second_mention
        ).replace("apples", rng.choice(["apples", "figs"])),
        random_text(rng.randrange(3), rng.choice([2, 3, 4, 8, 9, 15, 30])),
    ]
    return f"{rng.choice(['', INSTRUCTION])} {rng.choice(questions)}"


def test_flags_match_reference_on_generated_variants(table):
    rng = random.Random(0)
    items = [random_question(rng) for _ in range(14)]
    texts = []
    for seed in range(300):
        words = random_question(rng).split()
        words = words[rng.choice([0, 0, 2, 9]) : rng.choice([None, None, -1, -4])]
        padding = rng.choices(["", "", "Note", "5", random_text(seed + 9, 4)], k=2)
        convert_case = rng.choice([str, str, str, str.lower, str.upper, str.title])
        texts.append(convert_case(" ".join([padding[0], *words, padding[1]])))
    expected = plain_matcher.flag_contaminated(texts, items)
    assert 50 < sum(expected) < 250
    tables = table(DOCUMENTS_SCHEMA, *enumerate(texts)), table(
        ITEMS_SCHEMA, *enumerate(items)
    )
    flagged = flag_contamination(*tables).select("doc_id", "contaminated")
    assert_rows(flagged, [*enumerate(expected)])


def test_items_sharing_a_template_do_not_fan_out_alignments(table):
    rng = random.Random(0)
    names = [f"Q{word}" for word in vocabulary(2, 60)]
    questions = [
        make_apples_question(*rng.sample(names, 2), *divmod(n, 55)) for n in range(3000)
    ]
    items = [*enumerate(questions)][:2000]
    texts = [*enumerate(questions)][1000:]
    alignments = find_alignments(
        table(DOCUMENTS_SCHEMA, *texts), table(ITEMS_SCHEMA, *items)
    )
    actual = rows_of(
        alignments.select("document.doc_id", "item_id", "verbatim", "leaked")
    )
    assert len(actual) < 2 * len(texts)
    assert {(doc_id, 0, False, True) for doc_id, _ in texts} <= set(actual)
    assert {(doc_id, doc_id, True, True) for doc_id in range(1000, 2000)} <= set(actual)


def test_alignment_reports_position_and_changed_parameters(table):
    documents = table(
        DOCUMENTS_SCHEMA,
        (
            1,
            f"{random_text(1, 10)} {make_distance_question(friend='Bea', far='8 miles')}",
        ),
    )
    alignments = find_alignments(documents, table(ITEMS_SCHEMA, BENCHMARK[0])).drop(
        "document"
    )
    assert rows_of(alignments) == [(1, 10, 33, 23, 3, True, True, False)]


def test_placeholder_heavy_windows_count_if_one_window_has_enough_literal_words(table):
    item = "Tom has 5 kg, Ann has 3 kg, Bob has 2 kg. How much in total?"
    longer_item = (
        "Tom got 5 kg, Ann got 3 kg, Bob got 2 kg, Eve got 1 kg. Who got the most?"
    )
    documents = table(
        DOCUMENTS_SCHEMA,
        (1, "Tom has 7 kg, Ann has 9 kg, Bob has 4 kg. How much in total?"),
        (2, "Ida has 7 lb, Max has 9 lb, Joe has 4 lb. How much in total?"),
        (3, "Joe has 7 kg, Ann has 9 kg, Joe has 4 kg. How much in total?"),
        (4, "Ida got 7 kg, Max got 9 kg, Joe got 4 kg, Liv got 6 kg."),
    )
    flagged = flag_contamination(
        documents, table(ITEMS_SCHEMA, (1, item), (2, longer_item))
    )
    contaminated = (True, 1, 16, True, 0)
    clean = (False, None, 0, False, 1)
    assert_rows(
        flagged, [(1, *contaminated), (2, *contaminated), (3, *clean), (4, *clean)]
    )


def test_detects_items_in_scripts_without_spaces(table):
    items = [
        "世界上最深的湖泊位于哪个国家，它叫什么名字？",
        "コーヒーをいちばんたくさん作っている国はどこですか。",
        "ทะเลสาบที่ลึกที่สุดในโลกอยู่ที่ประเทศใด",
        "篮子里有12个苹果，吃掉一半以后还剩下多少个？",
    ]
    short_items = [
        "你好吗",
        "Größte Städte Österreichs",
        "Самое глубокое озеро",
        "가장 깊은 호수는",
    ]
    benchmark = [*enumerate(items + short_items)]
    rows = [(n, f"请看下面的问题{text}答案在后面") for n, text in benchmark]
    rows += [
        (8, f"Quiz{items[3].replace('12', '30')}"),
        (9, "世界上最深的湖泊非常寒冷"),
    ]
    flagged = flag_contamination(
        table(DOCUMENTS_SCHEMA, *rows), table(ITEMS_SCHEMA, *benchmark)
    )
    contaminated_rows = [*((n, True, n, False) for n in range(4)), (8, True, 3, True)]
    assert_rows(
        flagged.select(RESULT_COLUMNS),
        [*contaminated_rows, *((n, *CLEAN) for n in (4, 5, 6, 7, 9))],
    )


def test_drops_only_contaminated_rows(table):
    rows = [
        *edge_case_documents(),
        (908, make_distance_question()),
        (None, make_distance_question()),
    ]
    documents = with_clashing_columns(table(DOCUMENTS_SCHEMA, *rows))
    decontaminated = drop_contaminated(documents, table(ITEMS_SCHEMA, *BENCHMARK))
    assert_rows(decontaminated.select("doc_id", "text"), edge_case_documents())
    assert_clashing_columns_intact(decontaminated)


def test_handles_empty_inputs(table):
    assert flag_contamination(
        table(DOCUMENTS_SCHEMA), table(ITEMS_SCHEMA, *BENCHMARK)
    ).isEmpty()
    flagged = flag_contamination(
        table(DOCUMENTS_SCHEMA, (1, make_distance_question())), table(ITEMS_SCHEMA)
    )
    assert_rows(flagged, [(1, False, None, 0, False, 0)])
