-- uses: document_texts
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM document_texts
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT
        doc_id, word, place,
        is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM passages
), marked AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM marked
    WHERE NOT removed
    GROUP BY doc_id
), removals AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM marked
    WHERE removed
), runs AS (
    SELECT doc_id, {'start': min(place), 'end': max(place) + 1} AS span
    FROM removals
    GROUP BY doc_id, run
), listed AS (
    SELECT doc_id, list(span ORDER BY span.start) AS repeats FROM runs GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256,
    coalesce(repeats, []) AS repeats
FROM split
LEFT JOIN kept USING (doc_id)
LEFT JOIN listed USING (doc_id)
