WITH texts AS (
    SELECT doc_id, @normalised_words(text) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, @normalised_words(text) AS words, least(len(words), 13) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)
), text_windows AS (
    SELECT doc_id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
         (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
        FROM text_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_covered, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
