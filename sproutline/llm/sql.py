"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_LOWERCASE_CTE = """
    lowered AS (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents)"""

_WORDS_CTE = rf"""{_LOWERCASE_CTE},
    worded AS (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered)"""

EXACT_COPIES = f"""
    WITH {_LOWERCASE_CTE}
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM lowered WINDOW same AS (PARTITION BY text)"""

NEAR_COPIES = f"""
    WITH RECURSIVE {_WORDS_CTE},
    shingles AS (
        SELECT DISTINCT doc_id, unnest(if(len(words) < 2, words,
            [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingle
        FROM worded),
    sizes AS (
        SELECT doc_id, count(shingle) AS n
        FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
    reached AS (
        SELECT doc_id, doc_id AS one FROM sizes
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

DOCUMENT_PERPLEXITIES = f"""
    WITH {_WORDS_CTE},
    placed AS (
        SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM worded),
    trigrams AS (
        SELECT *, lag(c, 1, '') OVER text AS b, lag(c, 2, '') OVER text AS a
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    elsewhere AS (
        SELECT doc_id, place,
            count(*) OVER (PARTITION BY a, b, c)
                - count(*) OVER (PARTITION BY doc_id, a, b, c) AS n_abc,
            count(*) OVER (PARTITION BY b, c) - count(*) OVER (PARTITION BY doc_id, b, c) AS n_bc,
            count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY doc_id, c) AS n_c,
            count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n,
            count(DISTINCT doc_id) OVER () - 1 AS n_starts
        FROM trigrams),
    in_context AS (
        SELECT *, lag(n_bc, 1, n_starts) OVER text AS n_ab, lag(n_c, 1, n_starts) OVER text AS n_b
        FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    scored AS (
        SELECT doc_id, n_abc, log10(CASE
            WHEN n_abc > 0 THEN n_abc / n_ab
            WHEN n_bc > 0 THEN 0.4 * n_bc / n_b
            ELSE 0.16 * greatest(n_c, 1) / greatest(n, 1) END) AS score
        FROM in_context)
    SELECT doc_id, count(score) AS n_words, count(*) FILTER (n_abc = 0) AS n_backoffs,
        coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity
    FROM worded LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""

CHAT_DIGESTS = r"""
    WITH turns AS (
        SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
            row_number() OVER (ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST) place
        FROM conversations),
    whole AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS said,
            string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS trained,
            sum(24 + length(role) + length(text)
                + len(regexp_extract_all(text, '␛|<\||^\|'))) AS chars,
            sum(5 + len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))) AS tokens
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
        sha256(trained) AS loss_sha256, chars::BIGINT AS formatted_chars,
        0::BIGINT AS n_attachments, tokens::BIGINT AS expanded_tokens
    FROM whole"""
