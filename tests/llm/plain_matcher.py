"""Brute-force decontamination reference: check every item at every offset of every English text."""

import re
from collections import Counter
from functools import cache
from itertools import product

from aftergale.llm import templates
from aftergale.llm.templates import NAME, NUMBER, PLACEHOLDERS, UNIT

WINDOW = 8
MIN_TOKENS = 13
MIN_WORDS = 3
DECISIVE_TOKENS = 4
# Each mode is (match verbatim, case transform for items, consecutive tokens that must match).
MATCH_MODES = [
    (True, str, MIN_TOKENS),
    (False, str, WINDOW),
    (False, str.lower, MIN_TOKENS),
]


def tokens(text: str, verbatim: bool) -> tuple[tuple, list]:
    """Return the text's token shapes (normalised tokens) and the words each one represents."""
    shapes, values = [], []
    for raw_token in re.findall(r"[A-Za-z]+|\d(?:[\d.,]*\d)?|[$%]", text):
        shape = raw_token.lower() if verbatim else normalise_token(raw_token)
        if shape not in (NAME, NUMBER) or shapes[-1:] != [shape]:
            shapes.append(shape)
            values.append([])
        values[-1].append(templates.UNITS.get(raw_token.lower(), raw_token.lower()))
    return tuple(shapes), values


def normalise_token(raw_token: str) -> str:
    word = raw_token.lower()
    if word[0].isdigit() or word in templates.NUMBER_WORDS:
        return NUMBER
    if word in templates.UNITS:
        return UNIT
    if word in templates.GENDERED_PRONOUNS:
        return "he"
    is_name = (
        re.match("[A-Z].*[a-z]", raw_token) and word not in templates.SENTENCE_OPENERS
    )
    return NAME if is_name else word


@cache
def windows(shapes: tuple, width: int) -> dict[range, tuple]:
    width = min(width, len(shapes))
    return {
        range(n, n + width): shapes[n : n + width]
        for n in range(len(shapes) - width + 1)
    }


def flag_contaminated(texts: list[str], items: list[str]) -> list[bool]:
    """Return whether each text contains any of the benchmark items."""
    flags = [False] * len(texts)
    for verbatim, convert_case, width in MATCH_MODES:
        tokenized_items = [tokens(convert_case(item), verbatim) for item in items]
        patterns = {shapes for shapes, _ in tokenized_items}
        ngram_counts = Counter(
            ngram
            for pattern in patterns
            for ngram in set(windows(pattern, WINDOW).values())
        )
        tokenized_texts = [tokens(text, verbatim) for text in texts]
        for item in tokenized_items:
            shared_spans = (
                span
                for span, ngram in windows(item[0], WINDOW).items()
                if ngram_counts[ngram] > 1
            )
            unique_positions = set(range(len(item[0]))).difference(*shared_spans)
            for n, text in enumerate(tokenized_texts):
                offsets = range(-len(item[0]), len(text[0]))
                flags[n] |= any(
                    matches_at_offset(
                        item, unique_positions, text, offset, width, verbatim
                    )
                    for offset in offsets
                )
    return flags


def matches_at_offset(
    item: tuple,
    unique_positions: set,
    text: tuple,
    offset: int,
    width: int,
    verbatim: bool,
) -> bool:
    (shapes, item_values), (text_shapes, text_values) = item, text
    matches = {
        span: ngram
        for span, ngram in windows(shapes, width).items()
        if span.start + offset >= 0
        and text_shapes[span.start + offset : span.stop + offset] == ngram
    }
    covered = set().union(*matches)
    min_covered = min(len(shapes), MIN_TOKENS) if unique_positions else len(shapes)
    if len(covered) < min_covered or len(covered & unique_positions) < min(
        len(unique_positions), MIN_TOKENS
    ):
        return False
    if len(shapes) < DECISIVE_TOKENS:
        return verbatim and shapes == text_shapes
    max_literal_words = max(
        sum(shape not in PLACEHOLDERS for shape in ngram) for ngram in matches.values()
    )
    for i, j in product(covered, repeat=2):
        if shapes[i] == shapes[j] in (NAME, UNIT):
            value_pairs = (item_values[i], item_values[j]), (
                text_values[i + offset],
                text_values[j + offset],
            )
            if any(x == y for x, y in value_pairs) and any(
                set(x).isdisjoint(y) for x, y in value_pairs
            ):
                return False
    return bool(verbatim or max_literal_words >= MIN_WORDS)
