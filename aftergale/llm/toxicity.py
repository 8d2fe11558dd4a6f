"""A toxicity classifier trained by weak supervision.

1. Lexicon voters (labelling functions) are induced from any labelled documents and added to the
   seed voters. Spark scores all terms, and only those that explain a toxic text are collected.
2. Every document is matched against the voters' cues, and Spark counts each vote pattern.
3. ``LabelModel`` estimates the voters' accuracies and correlations from these counts.
4. Its posterior labels train a linear classifier with a separate weight for each cue.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from aftergale.llm import arrays
from aftergale.llm.label_model import LabelModel
from aftergale.llm.lexicon import CueMatcher, grouped_copies, select_marker_terms
from aftergale.llm.logistic import fit_logistic, predict_probabilities
from aftergale.llm.voters import ENGLISH_VOTERS, Voter
from aftergale.llm.words import apply_text_udf
from aftergale.storage.scratch import stage, staged

# The label model is fitted in memory, on at most 3 * 2**MAX_VOTERS combinations of label and votes.
MAX_VOTERS = 22


@dataclass(frozen=True)
class SupervisionSettings:
    """Seed voters and size limits that bound memory use during training."""

    voters: Sequence[Voter] = ENGLISH_VOTERS
    induced_voters: int = 8
    # Maximum number of labelled documents to use, sampled by a hash of their id.
    max_labelled: int = 50_000
    # Maximum number of documents to train the classifier on. Labelled documents take priority.
    max_training_rows: int = 200_000


class _TrainingExamples(NamedTuple):
    """Deduplicated training rows: flattened ``cues``, with row ``sizes`` and weighted ``counts``."""

    cues: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier (cue weights, then voter weights) and the label model used to train it."""

    cues: CueMatcher
    voters: Sequence[Voter]
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: SupervisionSettings = SupervisionSettings(),
    ) -> "ToxicityModel":
        """Train on all ``documents``, using ``toxic`` (0 or 1) from ``labels`` where available.

        Labels with any other value, a null or an unknown ``doc_id`` are ignored, and conflicting
        labels resolve to 1. Without labels, only the seed voters provide supervision. Without
        documents, the model predicts nothing as toxic. Labelled duplicates, and near-duplicates of
        a toxic text, are weighted as a single document. Other columns of both tables are ignored.
        """
        seed_voters = tuple(settings.voters)
        if not 0 < len(seed_voters) + settings.induced_voters <= MAX_VOTERS:
            raise ValueError(f"there must be from 1 to {MAX_VOTERS} voters")
        sampled_labels = broadcast(stage(_sample_labels(labels, settings.max_labelled)))
        texts = documents.select("doc_id", col("text").cast("string"))
        seed_terms = {term for voter in seed_voters for term in voter.terms}
        with grouped_copies(texts.join(sampled_labels, "doc_id")) as labelled_df:
            induced_terms = [
                term
                for term in select_marker_terms(labelled_df)
                if term not in seed_terms
            ]
            weights_df = broadcast(stage(_compute_duplicate_weights(labelled_df)))
        matcher = CueMatcher(
            terms=sorted(seed_terms.union(induced_terms)),
            patterns=sorted({voter.pattern for voter in seed_voters if voter.pattern}),
        )
        voters = seed_voters + _build_balanced_lexicons(
            induced_terms, settings.induced_voters
        )
        triggers = _build_trigger_matrix(matcher, voters)
        matched_cues = apply_text_udf(texts, matcher.find, "array<int>").alias("cues")
        cues_df = texts.select("doc_id", _text_hash(), matched_cues).join(
            sampled_labels, "doc_id", "left"
        )
        with staged(
            cues_df.join(weights_df, ["text_hash", "label"], "left")
        ) as training_df:
            examples = _collect_examples(training_df, settings.max_training_rows)
            label_model = _fit_label_model(training_df, triggers, voters)
        return cls(
            matcher,
            voters,
            label_model,
            *_fit_classifier(examples, triggers, label_model),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, and ``predicted`` (1 if >= 0.5, else 0).

        Null or empty texts get the same low score as texts without cues, and length alone has no
        effect. Only ``text`` is read, so identical texts get identical scores. Other columns pass
        through unless a new column has the same name. Empty input produces empty output.
        """
        scored_df = documents.withColumn(
            "score", apply_text_udf(documents, self._score_chunk, "double")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _score_chunk(self, texts: pa.Array) -> pa.Array:
        matches = self.cues.find(texts)
        cues = matches.flatten().to_numpy()
        sizes = matches.value_lengths().to_numpy()
        votes = _compute_votes(
            cues, sizes, _build_trigger_matrix(self.cues, self.voters)
        )
        features = _build_features(cues, sizes, votes, len(self.cues))
        return pa.array(predict_probabilities(self.weights, self.bias, *features))


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_df = labels.filter(
        col("toxic").cast("string").isin("0", "1") & isnotnull("doc_id")
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    return deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _compute_duplicate_weights(grouped_df: DataFrame) -> DataFrame:
    """Compute each text's ``share`` as 1 / its duplicate group size, as a decimal for exact sums."""
    group_sizes = grouped_df.groupBy("group").agg(F.sum("copies").alias("size"))
    weight = (1 / col("size")).cast("decimal(18, 16)").alias("share")
    return grouped_df.join(broadcast(group_sizes), "group").select(
        _text_hash(), "label", weight
    )


def _weighted_count() -> Column:
    return F.sum(coalesce("share", lit(1))).cast("double").alias("count")


def _collect_examples(training_df: DataFrame, limit: int) -> _TrainingExamples:
    sample_df = training_df.orderBy(isnull("label"), xxhash64("doc_id"), "cues").limit(
        limit
    )
    table = (
        sample_df.groupBy("cues", "label")
        .agg(_weighted_count())
        .orderBy("cues", "label")
        .toArrow()
    )
    cues = table["cues"].combine_chunks()
    return _TrainingExamples(
        cues.flatten().to_numpy(),
        cues.value_lengths().to_numpy(),
        table["label"].to_numpy().astype(float),
        table["count"].to_numpy(),
    )


def _build_balanced_lexicons(terms: Sequence[str], n_voters: int) -> tuple[Voter, ...]:
    """Distribute ranked terms round-robin to build lexicon voters of roughly equal strength."""
    return tuple(
        Voter(f"induced_{n}", tuple(terms[n::n_voters])) for n in range(n_voters)
    )


def _build_trigger_matrix(matcher: CueMatcher, voters: Sequence[Voter]) -> np.ndarray:
    """Build a boolean cue-by-voter matrix marking which cues trigger which voters."""
    voter_masks = [
        [
            *np.isin(matcher.terms, voter.terms),
            *(cue == voter.pattern for cue in matcher.patterns),
        ]
        for voter in voters
    ]
    return np.array(voter_masks, dtype=bool).T


def _compute_votes(
    cues: np.ndarray, sizes: np.ndarray, triggers: np.ndarray
) -> np.ndarray:
    votes = np.zeros((len(sizes), triggers.shape[1]), dtype=int)
    match_indices, voter_indices = np.nonzero(triggers[cues])
    votes[arrays.parent_indices(sizes)[match_indices], voter_indices] = 1
    return votes


def _build_features(
    cues: np.ndarray, sizes: np.ndarray, votes: np.ndarray, n_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build sparse features from cues and votes. Votes let rare terms share their lexicon's weight."""
    vote_rows, voter_indices = np.nonzero(votes)
    row_indices = np.concatenate([arrays.parent_indices(sizes), vote_rows])
    features = np.concatenate([cues, n_cues + voter_indices])
    return features[np.argsort(row_indices, kind="stable")], sizes + votes.sum(axis=1)


def _fit_label_model(
    training_df: DataFrame, triggers: np.ndarray, voters: Sequence[Voter]
) -> LabelModel:
    bits = np.arange(len(voters))

    def encode_vote(bit: int) -> Column:
        voter_cues = lit(np.flatnonzero(triggers[:, bit]).astype(np.int32))
        return arrays_overlap("cues", voter_cues).cast("int") * (1 << bit)

    vote_bitmask = sum(map(encode_vote, bits.tolist())).alias("ballot")
    vote_counts = (
        training_df.groupBy(vote_bitmask, "label")
        .agg(_weighted_count())
        .orderBy("ballot", "label")
        .toArrow()
    )
    return LabelModel.fit(
        votes=vote_counts["ballot"].to_numpy()[:, None] >> bits & 1,
        counts=vote_counts["count"].to_numpy(),
        known=vote_counts["label"].to_numpy().astype(float),
        stances=np.array([voter.says_toxic for voter in voters], dtype=int),
    )


def _fit_classifier(
    examples: _TrainingExamples, triggers: np.ndarray, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    votes = _compute_votes(examples.cues, examples.sizes, triggers)
    posterior = np.where(
        np.isnan(examples.labels), label_model.posterior(votes), examples.labels
    )
    features, sizes = _build_features(
        examples.cues, examples.sizes, votes, len(triggers)
    )
    # Append one non-toxic example with no cues so the fit is well defined without training data.
    rows = np.append(sizes, 0), np.append(posterior, 0), np.append(examples.counts, 1)
    return fit_logistic(features, *rows, width=sum(triggers.shape))
