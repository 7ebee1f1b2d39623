WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS doc_no, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
runs AS (
    SELECT doc_no, unnest(range(1, len(words) - 3)) AS start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS phrase
    FROM split
),
repeated_runs AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_no, phrase) > 1),
covered AS (
    SELECT doc_no, count(DISTINCT start + step) AS n
    FROM repeated_runs, range(5) AS steps(step)
    GROUP BY doc_no
),
measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(list_filter(
            lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')
        )) AS n_bullet_lines,
        len(list_filter(
            lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')
        )) AS n_ellipsis_lines,
        regexp_matches(body, '[Ll]orem ipsum') AS has_placeholder
    FROM split LEFT JOIN covered USING (doc_no)
),
judged AS (
    SELECT *, [
        n_words < 10,
        100 * n_repeat_words > 20 * n_words,
        word_chars < 2 * n_words,
        word_chars > 15 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * n_dup_lines > 50 * n_lines,
        100 * n_letters < 50 * word_chars,
        100 * n_capitals > 60 * n_letters,
        100 * n_bullet_lines > 90 * n_lines,
        100 * n_ellipsis_lines > 30 * n_lines,
        has_placeholder,
        n_words < 50,
        n_words > 100000
    ] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed,
    NOT list_bool_or(fails[1:11]) AS kept,
    list_sum(list_transform(fails, lambda has_failed, i: has_failed::BIGINT << (i - 1)))::BIGINT
        AS failed_rules,
    'standard-1' AS policy
FROM judged
