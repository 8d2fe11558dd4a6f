"""Fill-in-the-middle (FIM) transformation of documents for training left-to-right models.

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end
(Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022). All random
values come from a hash of the seed and the document id, so rows are independent and no shuffle is
needed. Python only computes the split points; Spark slices and concatenates the text.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from aftergale.functions.columns import ColumnOrName, as_column
from aftergale.llm.fenwick import TextBlockIndex, Unit
from aftergale.llm.words import apply_text_udf
from aftergale.operators.numbering import unpack_row, pack_row

# Output forms: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


@dataclass(frozen=True)
class InfillingSettings:
    """FIM settings: the split unit, the transformation rates and the sentinel tokens."""

    unit: Unit = "code_point"
    seed: int = 1
    rearranged_percent: int = 90
    # Percentage of the rearranged texts that use SPM order.
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in get_args(Unit):
            raise ValueError(f"unit must be one of {get_args(Unit)}, not {self.unit!r}")
        nested = any(inner in outer for inner, outer in permutations(self.marks, 2))
        overlapping = any(
            first.endswith(second[:length])
            for first, second in product(self.marks, repeat=2)
            for length in range(1, len(second))
        )
        if nested or overlapping:
            raise ValueError(
                "marks that overlap could not be told from the text beside them"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The sentinel tokens that precede the prefix, the suffix and the middle."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    documents: DataFrame, rules: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Rewrite each row's ``text`` in a randomly assigned ``form``: plain, psm or spm.

    Adds ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``. The last two count code
    points and are null for plain texts. Both split points are sampled uniformly from all unit
    boundaries of the full text, regardless of length; if they are equal, the middle is empty.

    Null texts are treated as empty. Texts that are empty or contain a sentinel stay plain. Rows
    with the same id, including null, get the same random values. Other columns are preserved unless
    an added column has the same name. Empty input gives an empty result.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    hash_key = concat_ws("", lit(f"{rules.seed}:"), col("doc_id").cast("string"))
    hashed_df = documents.select(
        pack_row(documents), text.alias("text"), sha2(hash_key, 256).alias("digest")
    )
    split_df = hashed_df.withColumns(
        {
            "cuts": _choose_split_points(hashed_df, rules.unit),
            "form": _choose_form(rules),
        }
    )
    is_rearranged = col("form") != PLAIN
    row = col("row").withField("text", _rearrange_text(rules))
    return unpack_row(
        split_df.withColumn("row", row),
        {
            "n_units": col("cuts.n_units"),
            "form": col("form"),
            "prefix_chars": when(is_rearranged, col("cuts.prefix_chars")),
            "middle_chars": when(is_rearranged, col("cuts.middle_chars")),
        },
    )


def restore_text(
    text: ColumnOrName = "text",
    form: ColumnOrName = "form",
    rules: InfillingSettings = InfillingSettings(),
) -> Column:
    """Invert ``fill_in_middle`` to recover the exact original text."""

    def substring_before(column: ColumnOrName, sentinel: str) -> Column:
        return substring_index(column, sentinel, 1)

    def substring_after(column: ColumnOrName, sentinel: str) -> Column:
        return substring_index(column, sentinel, -1)

    context = substring_before(text, rules.middle_mark)
    prefix = substring_before(
        substring_after(context, rules.prefix_mark), rules.suffix_mark
    )
    suffix = substring_before(
        substring_after(context, rules.suffix_mark), rules.prefix_mark
    )
    restored = concat(prefix, substring_after(text, rules.middle_mark), suffix)
    return when(as_column(form) == PLAIN, as_column(text)).otherwise(restored)


def _digest_uint32(index: int) -> Column:
    """Return the unsigned 32-bit word at ``index`` in the hexadecimal ``digest`` column."""
    return conv(substring("digest", 8 * index + 1, 8), 16, 10).cast("bigint")


def _choose_split_points(texts: DataFrame, unit: Unit) -> Column:
    def locate_splits(chunk: pa.Array, *random_values: pa.Array) -> pa.Array:
        index = TextBlockIndex(chunk, unit)
        split_a, split_b = (
            values.to_numpy() % (index.unit_counts + 1) for values in random_values
        )
        start = index.after(split_a.clip(max=split_b))
        end = index.after(split_a.clip(min=split_b))
        byte_lengths = start.bytes, end.bytes - start.bytes
        char_lengths = start.code_points, end.code_points - start.code_points
        return pa.StructArray.from_arrays(
            [index.unit_counts, *byte_lengths, *char_lengths], _SPLIT_FIELDS
        )

    schema = ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    return apply_text_udf(
        texts, locate_splits, schema, _digest_uint32(0), _digest_uint32(1)
    )


def _choose_form(rules: InfillingSettings) -> Column:
    is_plain = (col("text") == "") | (
        _digest_uint32(2) % 100 >= rules.rearranged_percent
    )
    for sentinel in rules.marks:
        is_plain |= col("text").contains(sentinel)
    is_suffix_first = _digest_uint32(3) % 100 < rules.suffix_first_percent
    return when(is_plain, PLAIN).when(is_suffix_first, SPM).otherwise(PSM)


def _rearrange_text(rules: InfillingSettings) -> Column:
    """Reorder the text for its ``form``, slicing bytes so Spark need not recount characters."""

    def build_segment(
        sentinel: str, start: Column, length: Column
    ) -> tuple[Column, Column]:
        content = substring(col("text").cast("binary"), start + 1, length)
        return lit(sentinel), content.cast("string")

    prefix_bytes, middle_bytes = (
        col(f"cuts.{name}_bytes").cast("int") for name in ("prefix", "middle")
    )
    prefix = build_segment(rules.prefix_mark, lit(0), prefix_bytes)
    middle = build_segment(rules.middle_mark, prefix_bytes, middle_bytes)
    suffix = build_segment(
        rules.suffix_mark, prefix_bytes + middle_bytes, octet_length("text")
    )
    return (
        when(col("form") == PSM, concat(*prefix, *suffix, *middle))
        .when(col("form") == SPM, concat(*suffix, *prefix, *middle))
        .otherwise(col("text"))
    )
