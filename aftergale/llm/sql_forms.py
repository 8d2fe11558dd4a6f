"""DuckDB SQL reference implementations of the corpus queries, intended for small tables."""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(one) AS component_id, min(one) = doc_id AS kept
FROM reached GROUP BY doc_id
"""

# Expected digests for ``conversation_digests``, computed directly from the input turns.
CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        sha256(string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn)) AS turns_sha256,
        concat(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant')) AS loss
    FROM conversations GROUP BY conv_id
)
"""

# The exact-match subset of ``benchmark_leaks``, which needs no templates.
VERBATIM_LEAKS_SQL = """
SELECT doc_id FROM documents d WHERE EXISTS (FROM benchmark b WHERE contains(d.text, b.text))
"""

# The exact nearest-neighbour search that ``embedding_neighbours`` approximates.
EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, v.vec_id,
    list_cosine_similarity(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, v.vec_id) <= 5
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n, [
        ('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)
    ] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || whole[1 : a] AS p, '<M>' || whole[a + 1 : b] AS m, '<S>' || whole[b + 1 : n] AS s
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
    if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END)
        AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

TRAINING_TRIPLES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, v.label = a.label AS same_label,
        list_dot_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON v.vec_id <> a.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5
"""

# Token counts and unigram score for ``document_log_probabilities``, given its ``training`` rows.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), 'the end')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    fsum(log10((coalesce(c, 0) + 0.1e0) / (SELECT sum(c) + 0.1e0 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""
