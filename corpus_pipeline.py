"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All but the last preserve the columns of ``documents``, regardless of their names. Every stage
handles texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from aftergale.llm.decontamination import drop_contaminated
from aftergale.llm.language import LanguageModel
from aftergale.llm.near_duplicates import drop_near_duplicates
from aftergale.llm.packing import pack_documents
from aftergale.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    held_out,
    read_table,
)
from aftergale.llm.substrings import remove_repeated_passages
from aftergale.llm.tokens import read_tokenizer
from aftergale.operators.numbering import unpack_row, pack_row
from aftergale.storage.scratch import run_checkpointed_steps


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no dominant language known to the model.

    Null and empty texts are dropped. Rows with a null ``doc_id`` or ``lang`` are excluded from
    training but still classified. Duplicate rows get the same result. Two-language ties are kept.
    """
    return LanguageModel.fit(docs.filter(~held_out())).keep_identified(docs)


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last. Exactly one row is kept even if ids tie or rows are identical.
    Null, empty and blank texts are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop documents that lose all words.

    ``n_chars``, if present, is recomputed for shortened texts. Null, empty and blank texts are
    kept. Rows that share an id, including duplicate rows, are not deduplicated against each other.
    Rows with a null id are left unchanged and do not affect other rows.
    """
    packed_row = pack_row(docs).withField("text", lit("")).alias("row")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", packed_row))
    is_shortened = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_shortened, n_chars).otherwise(col("row.n_chars"))
        )
    is_fully_removed = is_shortened & (col("n_removed") == col("n_words"))
    return unpack_row(
        deduplicated.filter(~is_fully_removed).select(row.alias("row")), {}
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a training sequence.

    A null or empty text becomes a single end token. Rows with a null or duplicate id are packed
    too, and chunks of equal length are placed in id order. Other columns are dropped.
    """
    return pack_documents(docs, read_tokenizer(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", merge_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each checkpoint until the next one is written."""
    steps = (partial(apply_stage, spark, sf_dir=sf_dir) for _, apply_stage in STAGES)
    return run_checkpointed_steps(read_table(spark, sf_dir, "documents"), steps)
