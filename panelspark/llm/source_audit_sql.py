"""Reference SQL (DuckDB dialect) for the source audit, over a table ``documents``."""

SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), words AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
), languages AS (
    SELECT lang, count(*) AS v, sum(lang_n) AS total FROM kept GROUP BY lang
), used AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN used USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(u.n, 0) + 5)) // (s.total + 5 * l.v) AS p,
           1 + (1000000000::HUGEINT * (k.lang_n + 5)) // (l.total + 5 * l.v) AS q
    FROM sources s JOIN kept k USING (lang) JOIN languages l USING (lang) LEFT JOIN used u USING (lang, source, term)
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
), found AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 50
"""
