WITH document_words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
item_words AS (
  SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
  FROM benchmark),
item_windows AS (
  SELECT DISTINCT item_id, width, words[place] AS first_word, words[place:place + width - 1] AS passage
  FROM item_words, unnest(range(1, len(words) - width + 2)) AS places(place)
  WHERE len(words) > 0),
document_windows AS (
  SELECT doc_id, unnest(range(1, len(words) + 1)) AS place,
    unnest([words[n:n + 9] FOR n IN range(1, len(words) + 1)]) AS following
  FROM document_words),
hit_words AS (
  SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
  FROM document_windows
  JOIN item_windows ON following[1] = first_word AND following[1:width] = passage),
hits AS (
  SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
