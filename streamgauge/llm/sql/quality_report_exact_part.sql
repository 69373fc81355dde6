-- Each document's measures of junk, which do not depend on the counted n-grams.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place:place + 2]) AS occurrences
    FROM split, unnest(range(1, len(words) - 1)) AS places(place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM triples, range(3) AS steps(step)
    WHERE occurrences > 1
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
