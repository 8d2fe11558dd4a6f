"""Normalise text to a template by replacing numbers, units and names with typed placeholders.

Words are classified without context, so a passage has the same template wherever it occurs.
Consecutive names or numbers, such as "Mary Ann" or "twenty-five", collapse into one slot.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    str_to_map,
    struct,
    transform,
    when,
    zip_with,
)

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
PLACEHOLDERS = (NUMBER, UNIT, NAME)

# Unicode blocks of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{A9E0}-\x{A9FF}\x{AA60}-\x{AA7F}"  # Thai, Lao, Tibetan, Myanmar
    r"\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{AA80}-\x{AADF}"  # Khmer, Buginese, Tai scripts
    r"\x{1B00}-\x{1B7F}\x{A980}-\x{A9DF}"  # Balinese, Javanese
    r"\x{3000}-\x{312F}\x{31A0}-\x{A4CF}"  # Kana, Bopomofo, Han, Yi
    r"\x{FF66}-\x{FF9F}\x{1AFF0}-\x{1B16F}"  # Rarer Kana
    r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"  # Rarer Han
)

# Matches words, numbers with separators, currency/percent/degree symbols, and single letters of
# unspaced scripts with their combining marks. Listing a-z first short-circuits the other checks.
TOKEN_PATTERN = (
    rf"[a-z[[\p{{L}}\p{{M}}]&&[^{_UNSPACED_SCRIPT_RANGES}]]]+"
    r"|[0-9](?:[0-9.,]*[0-9])?|[\p{Sc}%°]|\p{L}\p{M}*"
)

# English numbers that are written as one word.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and proportion, with spelling variants.
UNIT_SPELLINGS = """
    mm/millimeter/millimeters/millimetre/millimetres
    cm/centimeter/centimeters/centimetre/centimetres
    m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres
    inch/inches ft/foot/feet yd/yard/yards mile/miles
    mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms ton/tons/tonne/tonnes
    oz/ounce/ounces lb/lbs/pound/pounds/£
    ml/milliliter/milliliters/millilitre/millilitres liter/liters/litre/litres
    cup/cups pint/pints quart/quarts gallon/gallons
    sec/second/seconds min/minute/minutes hr/hrs/hour/hours day/days week/weeks month/months
    year/years mph kph
    $/dollar/dollars €/euro/euros ¥/yen ₹/rupee/rupees ¢/cent/cents
    %/percent °/degree/degrees
""".split()
UNITS = {
    word: group.split("/")[0] for group in UNIT_SPELLINGS for word in group.split("/")
}

# Words that are capitalised at the start of a sentence but are not proper nouns.
SENTENCE_OPENERS = """
    a after all an and are as assume at before but by calculate can compute consider determine did
    do does during each every find for from given he her his how i if in is it its let of on she
    since so solve suppose that the their then there these they this to we what when where which
    while who why with you
""".split()

# Pronouns vary with the name they refer to, so they are all normalised to the same word.
GENDERED_PRONOUNS = "he she him her his hers himself herself".split()


def with_shapes(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``words`` and ``shapes`` (each word or its placeholder).

    Numbers and unit symbols count as words; whitespace and punctuation are dropped. In scripts
    without spaces, such as Chinese, Japanese or Thai, each letter is a word.
    """
    raw_words = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0)
    return (
        texts.withColumn("written", raw_words)
        .withColumn("words", transform("written", lambda word: lower(word)))
        .withColumn("shapes", zip_with("written", "words", _word_shape))
        .drop("text", "written")
    )


def template() -> Column:
    """Return ``shapes`` with each run of names or of numbers collapsed into a single slot."""
    return F.filter("shapes", _is_token_start)


def with_tokens(texts: DataFrame, verbatim: Column) -> DataFrame:
    """Replace ``text`` with template ``tokens``, or literal word tokens where ``verbatim`` is true.

    Each token has a ``shape`` and spans the words from ``first`` to ``end`` (exclusive). For slots,
    ``value`` holds the words that the placeholder represents.
    """
    indices = sequence(lit(0), size("shapes"))
    boundaries = F.filter(
        indices, lambda i: verbatim | _is_token_start(get("shapes", i), i)
    )
    unit_map = str_to_map(lit(",".join(map(":".join, UNITS.items()))))

    def build_token(start: Column, end: Column) -> Column:
        word = get("words", start)
        shape = when(verbatim, word).otherwise(get("shapes", start))
        value = when(shape == UNIT, array(unit_map[word])).when(
            shape.isin(NUMBER, NAME), F.slice("words", start + 1, end - start)
        )
        fields = {"shape": shape, "value": value, "first": start, "end": end}
        return struct(*(field.alias(name) for name, field in fields.items()))

    n_tokens = greatest(size("borders") - 1, lit(0))
    tokens = zip_with(
        F.slice("borders", 1, n_tokens), F.slice("borders", 2, n_tokens), build_token
    )
    with_boundaries_df = with_shapes(texts).withColumn("borders", boundaries)
    return with_boundaries_df.withColumn("tokens", tokens).drop(
        "words", "shapes", "borders"
    )


def count_non_placeholders(shapes: Column) -> Column:
    """Count the elements of ``shapes`` that are not placeholders."""
    return size(reduce(array_remove, PLACEHOLDERS, shapes))


def _word_shape(written: Column, word: Column) -> Column:
    is_name = (
        (written != word)
        & ~word.isin(SENTENCE_OPENERS)
        & written.rlike(r"^\p{Lu}.*\p{Ll}")
    )
    return (
        when(F.ascii(written).between(ord("0"), ord("9")), NUMBER)
        .when(
            ~word.isin(*NUMBER_WORDS, *UNITS, *GENDERED_PRONOUNS),
            when(is_name, NAME).otherwise(word),
        )
        .when(word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(*UNITS), UNIT)
        .otherwise(GENDERED_PRONOUNS[0])
    )


def _is_token_start(shape: Column, place: Column) -> Column:
    return ~(
        ((shape == NAME) | (shape == NUMBER))
        & shape.eqNullSafe(get("shapes", place - 1))
    )
