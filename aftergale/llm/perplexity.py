"""Score documents by their probability under a neural language model trained on the corpus.

Fitting counts every word and trains a log-bilinear network on every token. Texts are
hash-partitioned into shards, each shard trains a replica of the network in its own task, and Spark
averages the weight updates. Training runs in rounds of increasing size: the small early rounds
establish a shared embedding space, so the many replicas in later rounds produce compatible updates.

The network predicts the most frequent words individually and all others by their spelling
signature. A signature's probability is distributed over its words using their exact counts. The
counts grow with the corpus, so they stay in a table. Only unlisted words, those outside a bounded
broadcast word list, are joined to it.

After word counting, texts are encoded as symbols and staged for both training and scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from aftergale.llm import arrays
from aftergale.llm.broadcasts import broadcast_model
from aftergale.llm.log_bilinear import NetworkSettings, Network
from aftergale.llm.word_counts import SMOOTHING, Vocabulary, count_words
from aftergale.llm.words import BATCH_BYTES, map_texts, text_chunks
from aftergale.operators.joins import lookup_join
from aftergale.operators.tables import get_shuffle_partitions
from aftergale.storage.scratch import releasing_shuffles, stage, staged

# Weight deltas are summed as integer multiples of this unit, so the sum is order-independent.
_WEIGHT_DELTA_UNIT = 2.0**-20
# Fraction of rows sampled to detect hot join keys. Affects only how the join is distributed.
_LOAD_SAMPLE_FRACTION = 0.02
# Approximate number of tokens per forward pass. A longer text is still processed whole.
_TOKENS_PER_PASS = 1 << 19
_ENCODED_SCHEMA = """doc_id bigint, trains boolean, n_tokens bigint, n_known bigint,
    base_score double, score double, unlisted array<string>, symbols binary"""


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training parallelism settings. None of them causes tokens to be skipped."""

    architecture: NetworkSettings = NetworkSettings()
    # Number of most frequent words that get their own embedding.
    modelled_words: int = 8192
    # Number of most frequent words whose counts are broadcast, at up to 76 bytes each.
    listed_words: int = 1 << 18
    # Approximate number of training tokens per network replica.
    shard_tokens: int = 1 << 20
    # Factor by which the shard count grows from one training round to the next.
    wave_growth: int = 8


@dataclass(frozen=True)
class WordModel:
    """A language model consisting of the full word ``counts`` table, a vocabulary and a network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Network

    @classmethod
    def fit(
        cls, documents: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "WordModel":
        """Train on the full ``text`` of every row, independent of row order and partitioning.

        Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
        A null text is treated as empty. All rows contribute to the word counts, but are
        deduplicated by id and words for network training. Ties in word count are broken by
        spelling. With empty input, all symbols are equally likely.
        """
        return cls._fit(_select_texts(documents, lit(True)), settings)[0]

    @classmethod
    def fit_and_score(
        cls,
        documents: DataFrame,
        is_training: Column,
        settings: ModelSettings = ModelSettings(),
    ) -> tuple["WordModel", DataFrame]:
        """Fit on rows where ``is_training`` is true and score all rows, encoding each only once."""
        model, encoded = cls._fit(_select_texts(documents, is_training), settings)
        return model, model._scores(encoded)

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log10 probability of the full text of each row in ``documents``.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (a smoothed unigram baseline) and this model's ``score``. The perplexity is
        ``10 ** (-score / n_tokens)``.

        A null or empty text is scored as a single end token, and long texts are never truncated.
        Rows with a null or duplicate id are scored independently. Other columns are dropped, and
        empty input returns an empty result.
        """
        return self._scores(
            _encode_texts(_select_texts(documents, lit(False)), self.vocabulary)
        )

    @classmethod
    def _fit(
        cls, texts: DataFrame, settings: ModelSettings
    ) -> tuple["WordModel", DataFrame]:
        training_texts = texts.filter("trains")
        with releasing_shuffles(texts.sparkSession):
            counts = stage(count_words(training_texts))
        vocabulary_sizes = settings.listed_words, settings.modelled_words
        vocabulary = Vocabulary.of(counts, training_texts.count(), *vocabulary_sizes)
        encoded = _encode_texts(texts, vocabulary)
        network = Network.untrained(vocabulary.symbol_masses, settings.architecture)
        n_shards = max(math.ceil(vocabulary.token_count / settings.shard_tokens), 1)
        with staged(_shard_texts(encoded.filter("trains"), n_shards)) as sharded:
            for shard_ids in _schedule_rounds(n_shards, settings.wave_growth):
                network = _train_round(
                    network, sharded, shard_ids, vocabulary.symbol_type
                )
        return cls(counts, vocabulary, network), encoded

    def _scores(self, encoded: DataFrame) -> DataFrame:
        scored = _with_network_scores(
            encoded.drop("unlisted"), self.network, self.vocabulary
        )
        terms = self._unlisted_terms(encoded)
        joined = scored.join(terms, "row", "left").fillna(0, ["seen", "term"])
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("seen")).alias("n_known"),
            (col("base_score") + col("term")).alias("base_score"),
            (col("score") + col("term")).alias("score"),
        )

    def _unlisted_terms(self, encoded: DataFrame) -> DataFrame:
        """Aggregate unlisted words per row: the number ``seen`` in training and the score term."""

        def explode_words(df: DataFrame) -> DataFrame:
            return df.select("row", explode("unlisted").alias("word"))

        def sample_key_loads() -> DataFrame:
            return explode_words(encoded.sample(_LOAD_SAMPLE_FRACTION, 0)).withColumn(
                "row_count", lit(1)
            )

        counts = self.counts.select("word", "count")
        joined = lookup_join(
            explode_words(encoded), counts, ["word"], sample_key_loads, unique=True
        )
        term = log10(coalesce("count", lit(0)) + SMOOTHING)
        return joined.groupBy("row").agg(
            count("count").alias("seen"), F.sum(term).alias("term")
        )


def _select_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        is_training.alias("trains"),
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text with ``_encode_chunk``, add a unique ``row`` id and stage the result."""
    broadcast = broadcast_model(texts.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each chunk is matched against the full word list, so use the largest chunks possible.
        return (
            _encode_chunk(chunk, broadcast.value)
            for chunk in text_chunks(batches, BATCH_BYTES)
        )

    encoded = map_texts(texts, encode, _ENCODED_SCHEMA)
    return stage(encoded.withColumn("row", monotonically_increasing_id()))


def _shard_texts(encoded: DataFrame, n_shards: int) -> DataFrame:
    """Deduplicate texts and return their ``symbols`` with a hashed ``shard`` and a sort ``key``."""
    distinct = encoded.select("doc_id", "symbols").distinct()
    key = xxhash64("doc_id", "symbols")
    return distinct.select(
        pmod(key, n_shards).alias("shard"), key.alias("key"), "symbols"
    )


def _deserialise_symbols(
    symbols: pa.Array, symbol_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the symbol count of each text."""
    data, offsets = arrays.get_bytes_and_offsets(symbols)
    return data.view(symbol_type), np.diff(offsets) // symbol_type.itemsize


def _schedule_rounds(n_shards: int, growth_factor: int) -> Iterator[range]:
    start, size = 0, 1
    while start < n_shards:
        yield range(start, min(start + size, n_shards))
        start, size = start + size, size * growth_factor


def _train_round(
    network: Network, encoded: DataFrame, shard_ids: range, symbol_type: np.dtype
) -> Network:
    """Train one replica per shard and average each weight row over the shards that updated it."""
    spark = encoded.sparkSession
    broadcast = broadcast_model(spark, network)
    columns = [
        f"change_{index}" for index in range(network.architecture.dimensions + 1)
    ]

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        before = broadcast.value
        texts = _deserialise_symbols(
            shard.sort_by("key")["symbols"].combine_chunks(), symbol_type
        )
        rng = np.random.default_rng([before.architecture.seed, key[0].as_py()])
        after = before.trained(*texts, rng)
        deltas = np.column_stack(
            [after.weights - before.weights, after.squares - before.squares]
        )
        updated_rows = np.flatnonzero(deltas.any(axis=1))
        quantised = np.rint(deltas[updated_rows].T / _WEIGHT_DELTA_UNIT).astype(
            np.int64, order="C"
        )
        return pa.table([updated_rows, *quantised], ["row", *columns])

    # Spark would otherwise coalesce these small partitions, though each takes seconds to process.
    n_tasks = min(len(shard_ids), get_shuffle_partitions(spark))
    shards = encoded.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
    partitioned = shards.withColumn("shard", col("shard").cast("int")).repartitionById(
        n_tasks, "shard"
    )
    schema = ", ".join(f"{name} bigint" for name in ("row", *columns))
    deltas = partitioned.groupBy("shard").applyInArrow(train_shard, schema)
    means = (
        deltas.groupBy("row")
        .agg(*(F.sum(name) / count("*") for name in columns))
        .toArrow()
    )
    broadcast.unpersist()

    updated = np.column_stack([network.weights, network.squares])
    updated[means["row"].to_numpy()] += (
        np.column_stack(means.columns[1:]) * _WEIGHT_DELTA_UNIT
    )
    return replace(
        network, weights=updated[:, :-1].copy(), squares=updated[:, -1].copy()
    )


def _with_network_scores(
    encoded: DataFrame, network: Network, vocabulary: Vocabulary
) -> DataFrame:
    """Add the log10 probability of ``symbols`` to ``score``, and stage the rows without symbols."""
    broadcast = broadcast_model(encoded.sparkSession, network)
    symbol_type = vocabulary.symbol_type

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, lengths = _deserialise_symbols(batch["symbols"], symbol_type)
        log_probs = broadcast.value.log_probabilities(symbols, lengths)
        scores = np.add.reduceat(
            log_probs, arrays.lengths_to_offsets(lengths)[:-1]
        ) / math.log(10)
        columns = {
            name: batch[name] for name in batch.column_names if name != "symbols"
        }
        return pa.record_batch(columns | {"score": batch["score"].to_numpy() + scores})

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_PASS
            ):
                yield score_batch(batch[row_slice])

    return stage(map_texts(encoded, score_partition, encoded.drop("symbols").schema))


def _encode_chunk(chunk: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Encode each text and compute its partial ``base_score`` and ``score``.

    The contributions of ``symbols`` and ``unlisted`` words are added later.
    """
    words, list_indices, signatures, symbols, lengths = vocabulary.tokens(chunk["text"])
    is_listed = list_indices >= 0
    log_counts = np.zeros(len(list_indices))
    log_counts[is_listed] = np.log10(
        vocabulary.listed_counts[list_indices[is_listed]] + SMOOTHING
    )
    conditional_log_probs = (
        log_counts - np.log10(vocabulary.signature_masses)[signatures]
    )
    conditional_log_probs[vocabulary.has_own_symbol(list_indices)] = 0
    doc_indices = arrays.parent_indices(words.counts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values[words.codes], len(lengths)).astype(float)

    total_mass = vocabulary.token_count + SMOOTHING * (vocabulary.distinct_count + 1)
    end_term = math.log10(vocabulary.text_count + SMOOTHING)
    is_unlisted = ~is_listed[words.codes]
    unlisted_offsets = arrays.lengths_to_offsets(is_unlisted)[words.bounds]
    unlisted_words = words.vocabulary.take(words.codes[is_unlisted])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "trains": chunk["trains"],
            "n_tokens": lengths,
            "n_known": words.counts
            - np.diff(unlisted_offsets)
            + (vocabulary.text_count > 0),
            "base_score": sum_per_text(log_counts)
            + end_term
            - lengths * math.log10(total_mass),
            "score": sum_per_text(conditional_log_probs),
            "unlisted": arrays.to_list_array(unlisted_words, unlisted_offsets),
            "symbols": arrays.to_binary_array(
                symbols, arrays.lengths_to_offsets(lengths)
            ),
        }
    )
