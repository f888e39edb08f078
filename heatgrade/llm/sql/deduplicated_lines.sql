WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, line_no,
           line || chr(10) || lead(line, 1) OVER doc || chr(10) || lead(line, 2) OVER doc AS content
    FROM lines
    WINDOW doc AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no FROM windows
    WHERE regexp_matches(content, '[^\x09-\x0D ]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, line_no + unnest([0, 1, 2]) AS line_no, true AS is_removed FROM later
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(
           string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') END AS text,
       count(line) AS n_lines, count(is_removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, line_no)
GROUP BY doc_id
