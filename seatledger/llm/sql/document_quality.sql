WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER running || ' ' || lead(word, 2) OVER running AS three
    FROM placed WINDOW running AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id
), of_words AS (
    SELECT doc_id, sum(length(word))::BIGINT AS chars, count_if(regexp_matches(word, '\pL')) AS lettered,
           count_if(regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}')) AS capitals
    FROM placed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 10 * lettered >= 7 * n_words AND 2 * capitals <= n_words
           AND 2 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$'))) <= len(lines) AS kept
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN of_words USING (doc_id)
