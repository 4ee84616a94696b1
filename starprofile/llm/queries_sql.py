"""DuckDB reference queries for the :mod:`starprofile.llm.queries` results expressible in SQL."""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals"""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS MATERIALIZED (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                              '[^\x20\x09-\x0D]+') AS plain
    FROM (SELECT doc_id, source, md5(body) AS copy, unnest(string_split(body, chr(10))) AS line
          FROM docs)
    WHERE n_words > 0),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (n_with_line > line_limit) AS n_removed_lines,
           sum(n_words) FILTER (n_with_line > line_limit) AS n_removed_words
    FROM (SELECT *, count(DISTINCT copy) OVER (PARTITION BY source, plain) AS n_with_line,
                 least(10000, greatest(5, count(DISTINCT copy) OVER (PARTITION BY source) / 100))
                     AS line_limit
          FROM lines)
    GROUP BY doc_id),
repeated AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS start,
           unnest([words[i : i + 7] FOR i IN generate_series(1, len(words) - 7)]) AS eight
    FROM docs),
by_window AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM repeated QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1), range(8) r(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(COLUMNS(['n_dup_lines', 'n_repeat_words', 'n_removed_lines',
                             'n_removed_words']), 0)::BIGINT
    FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN by_window USING (doc_id)),
judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(20, 0.3 * n_words)
               AS depleted
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM judged"""
