"""What some corpus queries return, stated a second time in plain DuckDB SQL. The tests compare the two."""

from riskloom.llm.url_filter import SUSPECT_HOSTS

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), starts AS (
    SELECT doc_id, list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: words[i:i + 4]) AS runs FROM words
), shingles AS (
    SELECT DISTINCT doc_id, coalesce(array_to_string(run, ' '), '') AS shingle
    FROM (SELECT doc_id, unnest(runs) AS run FROM starts)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 5 * n >= 4 * (a.size + b.size - n)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT one AS doc_id, class_id, n_links
FROM (SELECT one, min(other) AS class_id FROM reached GROUP BY one)
JOIN (SELECT one, count(*) - 1 AS n_links FROM links GROUP BY one) USING (one)
"""

URL_VERDICTS_SQL = f"""
WITH rules(site, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), matched AS (
    SELECT page_id, host, path, arg_max(site || prefix, len(site || prefix)) AS rule,
        arg_max(verdict, len(site || prefix)) AS ruled,
        list_filter({list(SUSPECT_HOSTS)}, lambda pattern: '.' || host GLOB pattern)[1] AS suspect
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
)
SELECT page_id, host, path, rule, coalesce(ruled, if(suspect IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, suspect, NULL) AS host_pattern
FROM matched
"""

SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest(list_transform(range(1, len(words) - 48), lambda i: array_to_string(words[i:i + 49], ' '))) AS sequence
    FROM words
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY sequence)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), suffixes AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 4])) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), totals AS (
    SELECT lang, count(*) AS n FROM suffixes GROUP BY lang
), frequent AS (
    SELECT lang, words[1:k] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS k FROM suffixes) GROUP BY ALL HAVING f >= 100
), fragments AS (
    SELECT lang, words[i:j] AS words, f FROM frequent, range(1, 6) first(i), range(1, 6) last(j)
    WHERE i < j AND j <= len(frequent.words) AND j - i + 1 < len(frequent.words)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM frequent own
    WHERE NOT EXISTS (FROM fragments o WHERE o.lang = own.lang AND o.words = own.words AND o.f >= own.f)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
