"""Tests for benchmark decontamination. Inline benchmark questions are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from motorpool.llm import decontamination, queries
from motorpool.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    index_by_id,
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and {} walks {} {} to the school. "
    "How much further than {} does {} have to walk each morning?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 1, "mile", "Bob", "Alice"
)
NUMBER_TABLE = "10 20 30 40 50 60 70 80 90 100 110 120 130 140"
SHORT_QUESTION = "Which planet has the tallest volcano?"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, NUMBER_TABLE),
    (3, SHORT_QUESTION),
    (4, "the"),
    (5, None),
    (6, ""),
    (7, ORIGINAL_QUESTION),
]

THAI_QUESTION = "แม่น้ำสายใดยาวที่สุดในประเทศไทยและไหลผ่านจังหวัดใดบ้าง"
CONVERSION_TEMPLATE = "Convert {} km {} m and {} km {} m to meters."
APPLES_TEMPLATE = (
    "{} has {} apples and {} has {} apples. How many apples do they have together?"
)
BENCHMARK += enumerate(
    [
        *(
            "Who wrote Hamlet?",
            "What is 17 * 23?",
            THAI_QUESTION,
            CONVERSION_TEMPLATE.format(5, 300, 2, 50),
        ),
        *(APPLES_TEMPLATE.format("Tom", 3, "Ann", 5), "Photosynthesis"),
    ],
    10,
)

# Test case -> (passage, expected leaked item ID, expected reparameterised flag).
PASSAGES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "upper case": (ORIGINAL_QUESTION.upper(), 1, False),
    "lower case without stops": (
        ORIGINAL_QUESTION.lower().replace(".", "").replace(" ", "\n"),
        1,
        False,
    ),
    "title case": (ORIGINAL_QUESTION.title(), 1, False),
    "a part": (" ".join(ORIGINAL_QUESTION.split()[5:20]), 1, False),
    "new slots": (
        QUESTION_TEMPLATE.format("Zoë", "1,250.5", "km", "Li", 3, "km", "Li", "Zoë"),
        1,
        True,
    ),
    "new numbers in lower case": (
        ORIGINAL_QUESTION.replace("12", "7").lower(),
        1,
        True,
    ),
    "number words": (
        QUESTION_TEMPLATE.format("Eve", "nine", "km", "Li", "two", "km", "Li", "Eve"),
        1,
        True,
    ),
    "full names": (
        ORIGINAL_QUESTION.replace("Alice", "Mary Ann").replace("Bob", "Jo Li"),
        1,
        True,
    ),
    "split names": (
        QUESTION_TEMPLATE.format("Eve", 5, "km", "Li", 3, "km", "Sam", "Ida"),
        None,
        False,
    ),
    "merged names": (
        QUESTION_TEMPLATE.format("Li", 5, "km", "Li", 3, "km", "Li", "Li"),
        None,
        False,
    ),
    "a split unit": (
        QUESTION_TEMPLATE.format("Eve", 5, "km", "Li", 3, "kg", "Li", "Eve"),
        None,
        False,
    ),
    "slots of other types": (
        QUESTION_TEMPLATE.format(1, "Eve", 5, 2, "Li", 5, 2, 1),
        None,
        False,
    ),
    "a common phrase": ("have to walk each morning", None, False),
    "the same table": (NUMBER_TABLE, 2, False),
    "another table": (NUMBER_TABLE.replace("0", "5"), None, False),
    "a short item": (SHORT_QUESTION, 3, False),
    "three words": ("who wrote Hamlet", 10, False),
    "two of three words": ("Who wrote Macbeth?", None, False),
    "a short sum": ("What is 17*23?", 11, False),
    "another short sum": ("What is 2 + 2?", None, False),
    "no spaces": (f"คำถามคือ{THAI_QUESTION}ครับ", 12, False),
    "three words without spaces": ("ยาวที่สุดในประเทศไทย", None, False),
    "mostly slots": (CONVERSION_TEMPLATE.format(7, 20, 11, 999), 13, True),
    "some of those slots": ("7 km 20 m and 11 km 999 m to go", None, False),
    "two-word names": (APPLES_TEMPLATE.format("Raj Patel", 7, "Mei Lin", 2), 14, True),
    "names in lower case": (
        APPLES_TEMPLATE.format("Raj Patel", 7, "Mei Lin", 2).lower(),
        14,
        True,
    ),
    "names that are also words": (
        APPLES_TEMPLATE.format("Morning", 7, "Planet", 2),
        14,
        True,
    ),
    "one word as a paragraph": ("\n\n- photosynthesis?\r\n\r\n", 15, False),
    "one word in a sentence": ("photosynthesis", None, False),
}


def benchmark(spark, items=BENCHMARK):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.fixture(scope="module")
def findings(spark):
    passages = enumerate(PASSAGES.values())
    rows = [
        (n, f"{generate_prose(n, 50)} {passage} {generate_prose(n + 99, 50)}")
        for n, (passage, *_) in passages
    ]
    docs = with_conflicting_columns(corpus(spark, rows + make_edge_case_rows()))
    return index_by_id(find_contamination(docs, benchmark(spark)))


@pytest.mark.parametrize("case", PASSAGES)
def test_classifies_passage_contamination(findings, case):
    _, item_id, reparameterised = PASSAGES[case]
    result = findings[list(PASSAGES).index(case)]
    assert (result["item_id"], result["reparameterised"]) == (item_id, reparameterised)
    assert result["contaminated"] == result["n_items"] == (item_id is not None)


def test_edge_case_texts_are_not_flagged(findings):
    assert not any(
        findings[doc_id]["contaminated"] for doc_id, *_ in make_edge_case_rows()
    )


def test_matches_substring_search_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    items = [row["text"].upper() for row in read_sample_rows(sample_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"].upper() for row in read_sample_rows(sample_dir)}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir), expected, ["doc_id", "contaminated"]
    )


def count_hits(monkeypatch):
    original_judge = decontamination._judge
    n_hits = []

    def spy_judge(hits):
        n_hits.append(hits.count())
        return original_judge(hits)

    monkeypatch.setattr(decontamination, "_judge", spy_judge)
    return n_hits


def test_passage_shared_across_documents_is_matched_once(spark, monkeypatch):
    preamble = "read this question with care and then mark which of four choices answers it best"
    items = benchmark(spark, [(n, f"{preamble} {'q' * (n + 1)}") for n in range(20)])
    n_hits = count_hits(monkeypatch)
    docs = corpus(
        spark,
        [
            f"{generate_prose(n, n)} {preamble} {generate_prose(n + 500, 9)}"
            for n in range(200)
        ],
    )
    expected = [(n, 20, 0, 15) for n in range(200)]
    columns = ["doc_id", "n_items", "item_id", "matched_tokens"]
    assert_same_rows(find_contamination(docs, items), expected, columns)
    assert n_hits == [
        8 + 5
    ]  # 8 literal windows, plus 5 template windows with the number as a slot.


def test_shared_template_hits_scale_with_documents_plus_items(spark, monkeypatch):
    preamble = (
        "read question {} with care and then mark which of the choices answers it best"
    )
    questions = [f"{preamble.format(n)} {'q' * (n + 1)} please" for n in range(100)]
    passages = [
        questions[n] if n < 100 else preamble.format(n // 2) for n in range(400)
    ]
    docs = corpus(
        spark, [f"{generate_prose(n, n)} {text} zzz" for n, text in enumerate(passages)]
    )
    n_hits = count_hits(monkeypatch)
    results = index_by_id(
        find_contamination(docs, benchmark(spark, list(enumerate(questions))))
    )
    for n, row in results.items():
        expected = (100, n, 17) if n < 100 else (100, 0, 15)
        assert (row["n_items"], row["item_id"], row["matched_tokens"]) == expected
    assert n_hits[0] < 12 * (400 + 100)


NAMES = [
    "Ida",
    "Omar",
    "Raj Patel",
    "Mei Lin",
    "Zoë",
    "Juan Carlos Ruiz",
    "Kofi",
    "Sven Berg",
]
UNITS = ["km", "miles", "kg", "hours", "dollars", "litres"]


def fill_template(template, rng, consistent=True):
    """Replace ``@0`` to ``@2`` with names, ``#`` with random numbers and ``%`` with a shared unit."""
    names = rng.sample(NAMES, 3)
    unit = rng.choice(UNITS)

    def fill_slot(slot):
        if slot[0] in "#%":
            return str(rng.randrange(1000)) if slot[0] == "#" else unit
        return names[int(slot[0][1])] if consistent else rng.choice(NAMES)

    return re.sub(r"@\d|#|%", fill_slot, template)


def test_hit_count_stays_bounded_as_items_per_template_grow(spark, monkeypatch):
    rng = random.Random(9)

    def generate_question(names):
        (name_a, name_b), (distance_a, distance_b) = rng.sample(names, 2), rng.choices(
            range(5), k=2
        )
        return QUESTION_TEMPLATE.format(
            name_a, distance_a, "km", name_b, distance_b, "km", name_b, name_a
        )

    docs = corpus(
        spark,
        [
            f"{generate_prose(n, 9)} {generate_question([*NAMES, 'Eve'])}"
            for n in range(100)
        ],
    )
    n_hits = count_hits(monkeypatch)
    for n_samples in (100, 3000):
        items = sorted(
            {
                generate_question(["Ida", "Omar", "Zoë", "Kofi", "Li"])
                for _ in range(n_samples)
            }
        )
        results = find_contamination(docs, benchmark(spark, list(enumerate(items))))
        assert_same_rows(results, [(len(items),)] * 100, ["n_items"])
    assert len(items) > 490 and n_hits[1] < 1.5 * n_hits[0] < 100 * 100 * 3


def extract_template_slots(text, vocabulary):
    """Return (slot marker or literal word, token positions, words) for each template entry."""

    def classify_token(token):
        pos, word = token
        if word.isdigit() or word.lower() in UNITS:
            return "#" if word.isdigit() else "%", pos
        return (
            (word.lower(), pos)
            if word.lower() in vocabulary and not word.istitle()
            else ("@", 0)
        )

    runs = groupby(enumerate(re.findall(r"\w+", text)), classify_token)
    return [
        (key[0], *zip(*((pos, word.lower()) for pos, word in run))) for key, run in runs
    ]


def match_brute_force(item, text, vocabulary):
    """Count matched item tokens by comparing literal and template windows at every text offset."""
    literal = [
        [(w, [pos], [w]) for pos, w in enumerate(t.lower().split())]
        for t in (item, text)
    ]
    covered = set()
    for item_entries, doc_entries in (
        literal,
        [
            extract_template_slots(item, vocabulary),
            extract_template_slots(text, vocabulary),
        ],
    ):
        item_codes, doc_codes = (
            [entry[0] for entry in side] for side in (item_entries, doc_entries)
        )
        n_slots = [
            sum(code in "@#%" for code in item_codes[i : i + 8])
            for i in range(len(item_entries) - 7)
        ]
        candidates = [
            i for i, n in enumerate(n_slots) if item_entries is literal[0] or 0 < n < 8
        ]
        for shift in range(-len(item_entries), len(doc_entries)):
            starts = (i for i in candidates if i + shift >= 0)
            hits = [
                i for i in starts if item_codes[i : i + 8] == doc_codes[i + shift :][:8]
            ]
            slot_indices = {
                i + n for i in hits for n in range(8) if item_codes[i + n] in "@%"
            }
            pairs = [
                (set(item_entries[i][2]), set(doc_entries[i + shift][2]))
                for i in slot_indices
            ]
            if all(
                x & y if a == b else a & b or x - y
                for (a, x), (b, y) in product(pairs, pairs)
            ):
                valid_hits = [i for i in hits if hits == candidates or n_slots[i] <= 4]
                covered |= {
                    pos
                    for i in valid_hits
                    for e in item_entries[i : i + 8]
                    for pos in e[1]
                }
    return len(covered)


def test_reparameterised_question_detection_matches_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [
        "".join(syllables)
        for syllables in product(["ba", "ke", "mi", "lo", "tu", "ro"], repeat=3)
    ]
    choices = [*vocabulary[:60], *["@0", "@1", "@2", "#", "# %"] * 6]

    def generate_template():
        pairs = (
            (rng.choice(choices), rng.choice(vocabulary))
            for _ in range(rng.randint(7, 14))
        )
        return " ".join(
            [*(word for pair in pairs for word in pair), rng.choice(choices)]
        )

    def add_random_context(passage):
        context = [
            rng.choice([*vocabulary[:9], "xyz", "abc", "Qrs", "12"]) for _ in range(10)
        ]
        convert_case = rng.choice([str, str, str.lower, str.upper])
        return convert_case(" ".join([*context[:5], passage, *context[5:]]))

    templates = [generate_template() for _ in range(60)]
    items = [fill_template(template, rng) for template in templates]
    leaked = [fill_template(templates[n % 60], rng) for n in range(300)]
    inconsistent = [
        fill_template(templates[n % 60], rng, consistent=False) for n in range(120)
    ]
    truncated = [
        " ".join(fill_template(templates[n % 60], rng).split()[3:19])
        for n in range(120)
    ]
    clean = [fill_template(generate_template(), rng) for _ in range(300)]
    texts = list(map(add_random_context, leaked + inconsistent + truncated + clean))
    results = index_by_id(
        find_contamination(
            corpus(spark, texts), benchmark(spark, list(enumerate(items)))
        )
    )

    item_vocabulary = set(" ".join(items).split()) & set(vocabulary)
    for n, text in enumerate(texts[:540]):
        n_matched = match_brute_force(items[n % 60], text, item_vocabulary)
        assert results[n]["matched_tokens"] == (n_matched if n_matched >= 13 else 0)
    recall = sum(results[n]["item_id"] == n % 60 for n in range(300)) / 300
    false_positive_rate = sum(results[n]["contaminated"] for n in range(540, 840)) / 300
    print(f"recall {recall:.3f}, false alarms {false_positive_rate:.3f}")
    assert recall >= 0.97 and false_positive_rate == 0


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, ORIGINAL_QUESTION),
        (None, "clean"),
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    clean_docs = drop_contaminated(docs, benchmark(spark, [(None, ORIGINAL_QUESTION)]))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [(None, "clean"), (2, None), (2, None)]
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
    assert find_contamination(corpus(spark, []), benchmark(spark)).count() == 0
