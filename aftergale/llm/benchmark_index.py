"""An index of token windows (n-grams) for finding benchmark items in documents.

Each item is normalised in three modes (the ``reading`` column), and items that normalise to the
same tokens share a *form*. A window shared by several forms, such as instruction boilerplate,
cannot identify any of them. Only windows unique to a form are used as join keys, so a document
window matches at most one form per mode, regardless of benchmark size. A form with no distinctive
tokens is instead matched in full, anchored on its rarest window.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from aftergale.functions.columns import explode_range
from aftergale.llm import templates
from aftergale.llm.rows import coalesce_narrow_table
from aftergale.operators.joins import lookup_join
from aftergale.storage.scratch import stage

# Normalisation modes: case-insensitive verbatim, template, and template of the lowercased text.
VERBATIM, TEMPLATE, UNCASED_TEMPLATE = range(3)
FORM_KEY = ["reading", "form"]

# Bit offsets of the window hash fields that select which bits to set in a Bloom filter cell.
_BIT_FIELDS = (46, 52, 58)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and search settings for detecting benchmark contamination."""

    # Tokens per window in the join. A shorter item forms a single window.
    window: int = 8
    # An alignment must cover this many of an item's tokens, or all of a shorter item. It must also
    # cover this many, or all, of the distinctive tokens (those in no window of another form).
    min_tokens: int = 13
    # A template match is too generic unless a matching window has this many non-placeholder words.
    min_words: int = 3
    # An item with fewer tokens could occur in any text, so it must match an entire document.
    decisive_tokens: int = 4
    # Maximum number of 64-bit cells in the broadcast Bloom filter. Does not affect results.
    filter_cells: int = 1 << 22


class BenchmarkIndex:
    """Staged equivalence ``classes`` of benchmark items, and the join ``keys`` for their forms.

    A class groups the items of one form whose names and units repeat in the same pattern. It stores
    the smallest ``item_id``, that item's ``tokens`` and the positions of the form's distinctive
    tokens (``own``).
    """

    def __init__(self, benchmark_df: DataFrame, rules: MatchRules):
        classes_df = stage(
            coalesce_narrow_table(_build_equivalence_classes(benchmark_df))
        )
        windows_df = _build_form_windows(classes_df, rules)
        forms_df = stage(coalesce_narrow_table(_get_distinctive_tokens(windows_df)))
        self.classes = classes_df.join(forms_df.select(*FORM_KEY, "own"), FORM_KEY)
        self.keys = stage(coalesce_narrow_table(_keys(windows_df, forms_df, rules)))
        width = least("length", lit(rules.window))
        widths, num_keys = self.keys.agg(collect_set(width), count("*")).first()
        self.widths = widths or [rules.window]
        self._cells = 1 << max(
            min(4 * num_keys, rules.filter_cells).bit_length() - 1, 0
        )

    def screen(self, windows_df: DataFrame) -> DataFrame:
        """Filter windows with a broadcast Bloom filter, without shuffling them.

        Keeps every row whose ``hash`` matches a key, plus a small number of false positives.
        """
        cell = col("hash").bitwiseAND(self._cells - 1).alias("cell")
        bits = (
            shiftright("hash", offset).bitwiseAND(63).cast("int")
            for offset in _BIT_FIELDS
        )
        one = lit(1).cast("bigint")
        mask = reduce(
            Column.bitwiseOR, (call_function("shiftleft", one, bit) for bit in bits)
        )
        bloom_filter_df = self.keys.groupBy(cell).agg(bit_or(mask).alias("bits"))
        probed_df = windows_df.select("*", cell).join(
            broadcast(bloom_filter_df), "cell"
        )
        return probed_df.filter(col("bits").bitwiseAND(mask) == mask).drop(
            "cell", "bits"
        )


def compute_fingerprint(verbatim: Column, *shapes: Column) -> Column:
    """Hash a window or form. An array hashes the same as its elements, and nulls are skipped."""
    return xxhash64(verbatim, *shapes)


def is_verbatim() -> Column:
    """Check whether a row's ``reading`` is the verbatim mode, which has no placeholders."""
    return col("reading") == VERBATIM


def covered_positions(starts: Column, width: Column) -> Column:
    """Return the distinct token positions covered by the windows beginning at ``starts``."""
    windows = transform(starts, lambda start: sequence(start, start + width - 1))
    return array_distinct(flatten(windows))


def _build_equivalence_classes(benchmark_df: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    variants = posexplode(array(text, text, lower(text))).alias("reading", "text")
    items_df = templates.with_tokens(
        benchmark_df.select("item_id", variants), is_verbatim()
    )
    entities = F.filter(
        "tokens", lambda token: token["shape"].isin(templates.NAME, templates.UNIT)
    )

    def find_first_occurrences(words: Column) -> Column:
        return transform(words, lambda word: array_position(flatten("values"), word))

    grouped = items_df.withColumn("values", entities["value"]).groupBy(
        "reading",
        compute_fingerprint(is_verbatim(), col("tokens.shape")).alias("form"),
        transform("values", find_first_occurrences),
    )
    return grouped.agg(F.min(struct("item_id", "tokens")).alias("item")).select(
        *FORM_KEY, "item.*"
    )


def _build_form_windows(classes_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Build each form's windows; ``holders`` counts the forms per mode that contain the window."""
    shapes = col("tokens.shape")
    forms_df = classes_df.select(
        *FORM_KEY, shapes.alias("shapes"), size(shapes).alias("length")
    )
    width = least("length", lit(rules.window))
    starts = explode_range(0, col("length") - width)
    window = F.slice("shapes", col("position") + 1, width)
    is_informative = is_verbatim() | (
        templates.count_non_placeholders(window) >= rules.min_words
    )
    windows_df = (
        forms_df.filter(col("length") > 0)
        .dropDuplicates(FORM_KEY)
        .withColumn("position", starts)
        .select(
            *FORM_KEY,
            "length",
            "position",
            width.alias("width"),
            compute_fingerprint(is_verbatim(), window).alias("hash"),
            is_informative.alias("telling"),
        )
    )
    windows_df = stage(coalesce_narrow_table(windows_df))
    counts_df = windows_df.groupBy("reading", "hash").agg(
        count_distinct("form").alias("holders")
    )
    shared_df = stage(coalesce_narrow_table(counts_df.filter(col("holders") > 1)))
    return lookup_join(windows_df, shared_df, ["reading", "hash"]).fillna(1, "holders")


def _get_distinctive_tokens(windows_df: DataFrame) -> DataFrame:
    """Return the positions of each form's distinctive tokens (``own``) and ``rarest`` window.

    Forms with no informative window (``telling``) are dropped.
    """
    shared_starts = collect_list(when(col("holders") > 1, col("position")))
    positions = sequence(lit(0), col("length") - 1)
    forms_df = windows_df.groupBy(*FORM_KEY, "length", "width").agg(
        array_except(positions, covered_positions(shared_starts, col("width"))).alias(
            "own"
        ),
        F.min(struct("holders", "position"))["position"].alias("rarest"),
        bool_or("telling").alias("telling"),
    )
    return forms_df.filter("telling")


def _keys(windows_df: DataFrame, forms_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Select the windows used as join keys, with the distinctive token count ``needed`` to match.

    ``form`` is null when that count is 0.
    """
    required_tokens = least(size("own"), lit(rules.min_tokens)).alias("needed")
    joined_df = windows_df.join(
        forms_df.select(*FORM_KEY, "rarest", required_tokens), FORM_KEY
    )
    is_distinctive = col("needed") > 0
    is_key = when(is_distinctive, col("holders") == 1).otherwise(
        col("position") == col("rarest")
    )
    form = when(is_distinctive, col("form")).alias("form")
    keys_df = joined_df.filter(is_key).select(
        "hash", "reading", form, "length", "position", "needed"
    )
    return keys_df.distinct()
