"""Detect benchmark items in a corpus, including variants with different names, numbers or units.

Documents and items are normalised to templates, then hash-joined on windows of both their templates
and their plain words. Windows that match an item at the same document offset form an alignment.
An alignment's slots are consistent if names and units are substituted one-to-one throughout, as in
a reparameterised question. Numbers are unconstrained, since two of them may be equal by chance.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
)

from aftergale.llm import templates
from aftergale.llm.benchmark_index import (
    FORM_KEY,
    TEMPLATE,
    BenchmarkIndex,
    MatchRules,
    covered_positions,
    compute_fingerprint,
    is_verbatim,
)
from aftergale.llm.rows import document_key, coalesce_narrow_table
from aftergale.operators.joins import lookup_join
from aftergale.operators.numbering import unpack_row, pack_row
from aftergale.storage.scratch import stage, staged


def find_alignments(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per position where a document matches enough of an item's words or template.

    Returns the ``document`` key, ``item_id``, the word span from ``first_token`` to ``end_token``,
    the item's ``matched_tokens``, its ``changed_slots``, whether these are ``consistent``, whether
    the item is ``leaked`` according to ``rules``, and whether the match is ``verbatim``. Items that
    share a template are represented by the smallest id in the best-matching class. The cost per
    match grows with the number of classes for its template.
    """
    index = BenchmarkIndex(benchmark, rules)
    texts = documents.select(
        document_key().alias("document"), col("text").cast("string")
    )
    with staged(index.screen(_hash_windows(texts, index.widths))) as windows:
        positions = stage(
            coalesce_narrow_table(_find_candidate_positions(windows, index, rules))
        )
    passages = stage(_extract_passages(texts, positions))
    candidates = lookup_join(passages, index.classes, FORM_KEY).filter(
        isnotnull("tokens")
    )
    classified = _classify_alignments(_with_match_coverage(candidates, rules), rules)

    sort_key = struct(~col("match.leaked"), "match.changed_slots", "match")
    best = classified.groupBy("document", *FORM_KEY, "shift").agg(
        F.min(sort_key)["match"].alias("match")
    )
    return best.filter(isnotnull("match")).select("document", "match.*").distinct()


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per row of ``documents``, flagging whether it contains a ``benchmark`` item.

    Returns ``doc_id``, ``contaminated``, and the ``item_id``, ``matched_tokens`` and
    ``reparameterised`` flag of the leaked item with the longest match (null, 0 and false for a
    clean document). Ties prefer a verbatim match, then the smallest id. ``weak_matches`` counts
    items that match but do not qualify as leaks: very short items, and templates with inconsistent
    slots or too few literal words.

    All items are searched for, and texts are never truncated. Null or empty texts are clean, and
    items without words match nothing. In both tables, rows with a null or duplicate id are each
    evaluated on their own text. Other columns are dropped. An empty benchmark flags nothing.
    """
    sort_key = struct(
        (-col("matched_tokens")).alias("shortness"), (~col("verbatim")).alias("changed")
    )
    by_item = find_alignments(documents, benchmark, rules).groupBy(
        "document", "item_id"
    )
    items = by_item.agg(
        bool_or("leaked").alias("leaked"), F.min(sort_key).alias("longest")
    )
    summaries = items.groupBy("document").agg(
        F.min(when(col("leaked"), struct("longest", "item_id"))).alias("leak"),
        count_if(~col("leaked")).alias("weak_matches"),
    )
    joined = documents.select(document_key().alias("document")).join(
        summaries, "document", "left"
    )
    return joined.select(
        "document.doc_id",
        isnotnull("leak").alias("contaminated"),
        "leak.item_id",
        coalesce(-col("leak.longest.shortness"), lit(0)).alias("matched_tokens"),
        coalesce("leak.longest.changed", lit(False)).alias("reparameterised"),
        coalesce("weak_matches", lit(0)).alias("weak_matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, preserving all columns."""
    leaks = (
        find_alignments(documents, benchmark, rules).filter("leaked").select("document")
    )
    keyed = documents.select(pack_row(documents), document_key().alias("document"))
    return unpack_row(
        keyed.join(
            stage(coalesce_narrow_table(leaks.distinct())), "document", "left_anti"
        ),
        {},
    )


def _hash_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the ``hash`` and start position of every window over a text's words and template."""
    views = stack(lit(2), lit(True), "words", lit(False), templates.template())
    stacked = templates.with_shapes(texts).select(
        "document", views.alias("verbatim", "shapes")
    )
    last_start = size("shapes") - min(widths)
    starts = stacked.withColumn(
        "found_at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    shapes = (
        when(col("width") > offset, get("shapes", col("found_at") + offset))
        for offset in range(max(widths))
    )
    return starts.withColumn("width", explode(lit(list(widths)))).select(
        "document",
        "found_at",
        compute_fingerprint(col("verbatim"), *shapes).alias("hash"),
    )


def _find_candidate_positions(
    windows: DataFrame, index: BenchmarkIndex, rules: MatchRules
) -> DataFrame:
    """Collect, per document and view, the ``places`` where enough of a form's key windows align."""
    hits = lookup_join(windows, index.keys, ["hash"]).filter(isnotnull("reading"))
    alignment = struct(
        *FORM_KEY, "length", (col("found_at") - col("position")).alias("shift")
    )
    span_length = F.max("position") - F.min("position") + rules.window
    grouped = hits.groupBy(
        "document", is_verbatim().alias("verbatim"), alignment.alias("place")
    )
    candidates = grouped.agg((span_length >= F.max("needed")).alias("enough")).filter(
        "enough"
    )
    return candidates.groupBy("document", "verbatim").agg(
        collect_list("place").alias("places")
    )


def _extract_passages(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Extract the tokens at each position as ``found``, null-padded before the start of the text.

    A null ``form`` is filled in with the fingerprint of the extracted tokens.
    """
    tokenized = templates.with_tokens(
        texts.join(positions, "document"), col("verbatim")
    )
    padding = greatest(-col("shift"), lit(0))
    tokens = F.slice("tokens", col("shift") + padding + 1, col("length") - padding)
    passage = concat(array_repeat(lit(None), padding), tokens)
    return tokenized.select("document", "tokens", inline("places")).select(
        "document",
        "reading",
        coalesce("form", compute_fingerprint(is_verbatim(), passage["shape"])).alias(
            "form"
        ),
        "shift",
        passage.alias("found"),
        size("tokens").alias("text_tokens"),
    )


def _with_match_coverage(passages: DataFrame, rules: MatchRules) -> DataFrame:
    """Add the item positions ``covered`` by matching windows, and their ``slots``.

    When names are not slots, a gap could hide an inconsistent name, so only long runs count.
    """
    max_width = when(col("reading") == TEMPLATE, rules.window).otherwise(
        rules.min_tokens
    )
    width = least(size("tokens"), max_width)

    def get_shapes(col_name: str, start: Column) -> Column:
        return F.slice(col_name, start + 1, width)["shape"]

    def build_replacement(position: Column) -> Column:
        item_token = get("tokens", position)
        doc_token = get("found", position)
        fields = {
            "shape": item_token["shape"],
            "original": item_token["value"],
            "found": doc_token["value"],
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def has_min_words(start: Column) -> Column:
        return (
            templates.count_non_placeholders(get_shapes("tokens", start))
            >= rules.min_words
        )

    starts = sequence(lit(0), size("tokens") - width)
    matching_starts = F.filter(
        starts, lambda start: get_shapes("tokens", start) == get_shapes("found", start)
    )
    slots = F.filter(
        transform("covered", build_replacement),
        lambda slot: slot["original"].isNotNull(),
    )
    return (
        passages.withColumn("starts", matching_starts)
        .withColumn("telling", is_verbatim() | exists("starts", has_min_words))
        .withColumn("covered", covered_positions(col("starts"), width))
        .withColumn("slots", slots)
        .withColumn("replacements", array_distinct("slots"))
    )


def _classify_alignments(alignments: DataFrame, rules: MatchRules) -> DataFrame:
    """Add a ``match`` struct, null unless enough of the item and its ``own`` wording is covered."""

    def has_min_coverage(positions: Column, reference_col: str) -> Column:
        return size(positions) >= least(size(reference_col), lit(rules.min_tokens))

    def filter_changed(slots_col: str) -> Column:
        return F.filter(slots_col, lambda slot: slot["original"] != slot["found"])

    def is_slot_consistent(slot: Column) -> Column:
        return forall("replacements", lambda other: _slots_consistent(slot, other))

    covered = col("covered")
    length = size("tokens")
    is_consistent = forall(filter_changed("replacements"), is_slot_consistent)
    is_decisive = (length >= rules.decisive_tokens) | is_verbatim() & (
        length == col("text_tokens")
    )
    match = struct(
        "item_id",
        get("found", array_min(covered))["first"].alias("first_token"),
        get("found", array_max(covered))["end"].alias("end_token"),
        size(covered).alias("matched_tokens"),
        size(filter_changed("slots")).alias("changed_slots"),
        is_consistent.alias("consistent"),
        (is_consistent & col("telling") & is_decisive).alias("leaked"),
        is_verbatim().alias("verbatim"),
    )
    is_match = has_min_coverage(covered, "tokens") & has_min_coverage(
        array_intersect(covered, "own"), "own"
    )
    return alignments.withColumn("match", when(is_match, match))


def _slots_consistent(left: Column, right: Column) -> Column:
    """Check that two names or units that are equal on one side share a word on the other.

    Overlap is sufficient because "John Smith" may reappear as "John", and a capitalised word next
    to a quoted item is merged into the item's first or last name slot.
    """

    def maps_consistently(source: str, target: str) -> Column:
        return (left[source] != right[source]) | arrays_overlap(
            left[target], right[target]
        )

    is_exempt = (left["shape"] != right["shape"]) | (left["shape"] == templates.NUMBER)
    return is_exempt | maps_consistently("original", "found") & maps_consistently(
        "found", "original"
    )
