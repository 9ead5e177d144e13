"""DuckDB reference queries for the two similarity joins, used only by the tests.

Both compute the overlap of every pair with a word or shingle in common, without pruning or hashing.
"""

_WORDS_SQL = r"""
regexp_extract_all(
  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')
"""

LINE_DEDUP_SQL = f"""
WITH parts AS (
  SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), lines AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY doc_id, line) AS place, list_distinct({_WORDS_SQL}) AS words
  FROM parts
), held AS MATERIALIZED (
  SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeated AS (
  SELECT later.place
  FROM held later JOIN held earlier ON earlier.word = later.word AND earlier.place < later.place
  GROUP BY later.place, later.size, earlier.place, earlier.size
  HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))
), judged AS (
  SELECT doc_id, coalesce(string_agg(text, chr(10) ORDER BY line) FILTER (NOT goes), '') AS text,
         count(*) FILTER (goes) AS removed
  FROM (SELECT *, place IN (FROM repeated) AS goes FROM lines) GROUP BY 1
)
SELECT doc_id, judged.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
"""

SIMILARITY_CLASSES_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
  SELECT doc_id, list_distinct([
           array_to_string(words[at_word:at_word + 4], ' ')
           FOR at_word IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
         ]) AS shingles
  FROM (SELECT doc_id, coalesce({_WORDS_SQL}, []) AS words FROM documents)
), held AS MATERIALIZED (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other
  FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, a.size, b.doc_id, b.size
  HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
  SELECT doc_id, doc_id FROM sets
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
