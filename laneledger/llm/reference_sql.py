"""DuckDB reference queries that tests use to validate the reports expressible in SQL."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
placed AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
),
windows AS (
    SELECT row_id, place, list(word) OVER ahead AS five
    FROM placed
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT row_id, range(place, place + 5) AS places
    FROM windows
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
),
repeats AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(places) AS place FROM repeated)
    GROUP BY row_id
),
ledger AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
        length(regexp_replace(whole, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        length(regexp_replace(whole, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
        length(regexp_replace(whole, '\P{Lu}+', '', 'g')) AS n_capitals,
        (
            if(n_words < 10, 1, 0)
            + if(100 * n_repeat_words > 20 * n_words, 2, 0)
            + if(100 * n_symbols > 10 * n_words, 4, 0)
            + if(100 * n_dup_lines > 30 * len(lines), 8, 0)
            + if(word_chars < 3 * n_words OR word_chars > 12 * n_words, 16, 0)
            + if(100 * n_letters < 50 * word_chars, 32, 0)
            + if(100 * n_capitals > 50 * n_letters, 64, 0)
        )::BIGINT AS failure_bits
    FROM split LEFT JOIN repeats USING (row_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    failure_bits = 0 AS kept,
    failure_bits,
    'v2' AS policy_version
FROM ledger
"""

EXACT_COPIES = r"""
WITH compared AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM compared
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS FIRST)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM latest AS revisits
    FROM pages
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, latest, NULL) AS refers_to
FROM payloads
"""
