"""Small test corpora. All words, languages and texts are synthetic."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names the operators use for intermediate or output columns, plus one that needs quoting.
CLASHING_NAMES = (
    """row part place before number position document key_0 result blocks words
    hash leader node label cues length items filled a.b""".split()
)


def vocabulary(
    seed: int, size: int = 400, letters: str = string.ascii_lowercase
) -> list[str]:
    """Generate distinct words of three to eight characters sampled from ``letters``."""
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)}
    )


def random_text(seed: int, n_words: int, words: list[str] | None = None) -> str:
    """Generate a text of ``n_words`` random, space-separated words."""
    return " ".join(random.Random(seed).choices(words or vocabulary(0), k=n_words))


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, wordless and very long texts, null ids, and duplicate ids and rows."""
    duplicate_text = random_text(901, 40)
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (904, "12 ?! 3.5"),
        (905, "Ünï  cödé  字 \U0001f300 \x00"),
        (906, random_text(906, 30_000)),
        (907, "x" * 20_000),
        (908, duplicate_text),
        (908, duplicate_text),
        (908, random_text(908, 40)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), random_text(909, 20)),
        (2**63 - 1, random_text(909, 20)),
    ]


def with_clashing_columns(df, *extra_names: str):
    """Add columns that may collide with internal ones, each with its own name as its value."""
    names = [name for name in (*CLASHING_NAMES, *extra_names) if name not in df.columns]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def assert_clashing_columns_intact(df, *excluded_names: str) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    names = [name for name in CLASHING_NAMES if name not in excluded_names]
    assert [*df.select(*(f"`{name}`" for name in names)).distinct().collect()] == [
        tuple(names)
    ]
