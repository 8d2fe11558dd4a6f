"""Each corpus operator applied to a whole table of a folder, reporting one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aftergale.llm import chat
from aftergale.llm.decontamination import flag_contamination
from aftergale.llm.hard_negatives import mine_hard_negatives
from aftergale.llm.infilling import fill_in_middle, restore_text
from aftergale.llm.language import LanguageModel
from aftergale.llm.near_duplicates import group_near_duplicates
from aftergale.llm.neighbours import nearest_neighbours
from aftergale.llm.packing import split_into_pieces, pack_pieces
from aftergale.llm.perplexity import WordModel
from aftergale.llm.sharding import assign_shards
from aftergale.llm.substrings import remove_repeated_passages
from aftergale.llm.token_files import TokenFiles
from aftergale.llm.tokens import read_tokenizer
from aftergale.llm.toxicity import ToxicityModel
from aftergale.llm.words import tokenize
from aftergale.storage.scratch import resolve_output_folder, stage

SHARDS = 24
# One in this many documents is held out from the classifiers, and from the word model.
FOLDS, WORD_MODEL_FOLDS = 5, 10
NEIGHBOURS = 5
QUERY_SPACING, ANCHOR_SPACING = 50, 100
# The tokenizer file and the id that ends a document, for stored ids and for packed sequences.
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int = FOLDS) -> Column:
    """Whether ``doc_id`` is in the one of ``folds`` that nothing is learned from. A null id is."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return coalesce(fold == 0, lit(True)).alias("held_out")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic."""
    documents = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out())
    )
    return model.score(documents).select("doc_id", held_out(), "score", "predicted")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a shuffle into shards with equally many rows. No text is moved."""
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(stage(digests), SHARDS, text_hash="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language, and how many languages it mixes."""
    documents = read_table(spark, folder, "documents")
    identified = LanguageModel.fit(documents.filter(~held_out())).identify(documents)
    n_languages = size("proportions").alias("n_languages")
    return identified.select("doc_id", held_out(), "lang_pred", "score", n_languages)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words repeat an earlier document, and a digest of the rest."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(texts)
    kept = sha2(concat_ws(" ", tokenize("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, and which."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return flag_contamination(*tables)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of all embeddings to every fiftieth one."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SPACING == 0)
    return nearest_neighbours(embeddings, queries, NEIGHBOURS)


def stored_token_ids(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Store all documents as token ids, and give a checksum of each as read from the files."""
    files = TokenFiles(spark, f"{resolve_output_folder(spark, output_dir)}/token_ids")
    files.write(
        read_table(spark, folder, "documents"),
        read_tokenizer(FILE_TOKENIZER),
        FILE_END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return files.read_documents().select("doc_id", "start", "n_tokens", checksum)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of each document, with a checksum of its ids and its place in a sequence."""
    documents = read_table(spark, folder, "documents")
    pieces = split_into_pieces(
        documents, read_tokenizer(PACKING_TOKENIZER), PACKING_END_ID
    )
    digests = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(stage(digests))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for infilling, with digests of the result and of its reversal."""
    examples = fill_in_middle(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return examples.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a neural and a unigram model of nine tenths."""
    documents = read_table(spark, folder, "documents")
    unseen = held_out(WORD_MODEL_FOLDS)
    model, scores = WordModel.fit_and_score(documents, ~unseen)
    train_tokens = (
        lit(model.vocabulary.token_count).cast("bigint").alias("train_tokens")
    )
    return scores.select(
        "doc_id", unseen, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Every hundredth embedding with its positives and the hard negatives of each."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_SPACING == 0)


def formatted_conversations(
    spark: SparkSession, folder: str, further_turns: DataFrame | None = None
) -> DataFrame:
    """Each conversation and its trained text, as read back from its formatted examples."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if further_turns is not None:
        turns = turns.unionByName(further_turns)
    return conversation_digests(chat.expand_prefix_targets(turns, keep_tail=True))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read each conversation and all that is trained on back from its examples, tail included."""
    turns = when(col("is_last"), chat.parse_turns("text")).alias("turns")
    parsed = examples.select(
        "conv_id",
        "example",
        turns,
        chat.loss_text().alias("loss"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    replies = sort_array(collect_list(struct("example", "loss")))
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(replies["loss"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
