WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_replace(lower(regexp_replace(trim(coalesce(source, '')),
            '^\w+://([^/:?#]+).*$', '\1')), '^www\.', '') AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM numbered WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines)
            AS any_failed,
        host
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count_if(any_failed) AS failures FROM signals GROUP BY host
), prior AS (
    SELECT avg(failures / n) AS mean, var_pop(failures / n) AS spread,
        spread - mean * (1 - mean) * avg(1 / n) AS excess,
        least(greatest(if(excess > 1e-12, (mean * (1 - mean) - spread) / excess, 1000), 2), 1000)
            AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (failures + (SELECT mean * strength FROM prior))
        / (n + (SELECT strength FROM prior)) AS rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rate <= 0.5 AS kept, any_failed, host, rate AS host_failure_rate,
    rate <= 0.5 AS host_kept
FROM signals JOIN verdicts USING (host)
