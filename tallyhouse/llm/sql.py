"""DuckDB reference SQL for some of the queries, used by the tests to compute expected results."""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    windows AS (
        SELECT doc_id, first, md5(array_to_string(words[first:first + 49], ' ')) AS passage
        FROM (SELECT *, unnest(range(1, len(words) - 48)) AS first FROM docs)
    ),
    later AS (SELECT doc_id, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    gone AS (SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place FROM later),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        ANTI JOIN gone USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
           sha256(coalesce(kept.text, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)
"""
