WITH numbered AS (
    SELECT row_number() OVER () AS n, doc_id, source, text, string_split(text, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT n, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM numbered)
), boilerplate AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5
), kept AS (
    SELECT n, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS cleaned
    FROM lines ANTI JOIN boilerplate USING (content)
    GROUP BY n
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(cleaned, '') END AS text,
       coalesce(len(parts), 0)::INTEGER AS n_lines,
       (coalesce(len(parts), 0) - coalesce(n_kept, 0))::INTEGER AS n_removed
FROM numbered LEFT JOIN kept USING (n)
