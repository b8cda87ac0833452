-- Shared steps of the inbox, for DuckDB over the input tables registered as views.
-- Lines are handled as hex text: byte i of a line is characters 2i+1..2i+2.
manifest AS (
    SELECT path, CAST(modified_at AS TIMESTAMP) AS modified_at, size_bytes,
           CAST(row_number() OVER (ORDER BY modified_at, path) AS INTEGER) AS file_seq
    FROM feed_files
    WHERE ends_with(path, '.txt')
),
new_files AS (
    SELECT m.* FROM manifest m
    WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.path = m.path)
),
hex_lines AS (
    SELECT l.path, n.file_seq, CAST(l.line_no AS INTEGER) AS line_no, hex(l.raw) AS h0
    FROM feed_lines l JOIN new_files n ON l.path = n.path
),
stripped AS (
    SELECT path, file_seq, line_no,
           CASE WHEN right(h1, 2) = '0D' THEN left(h1, length(h1) - 2) ELSE h1 END AS h
    FROM (SELECT *, CASE WHEN right(h0, 2) = '0A' THEN left(h0, length(h0) - 2) ELSE h0 END AS h1 FROM hex_lines)
),
lines AS (
    SELECT path, file_seq, line_no, h, unhex(h) AS content, length(h) / 2 <= 5 AS skipped FROM stripped
),
routes AS (
    SELECT n.path, n.file_seq,
           CASE WHEN coalesce(length(list_filter(regexp_extract_all(f.h, '..'), lambda x: x = '20')), 0) >= 2
                THEN 'roster' ELSE 'punch' END AS kind
    FROM new_files n LEFT JOIN lines f ON f.path = n.path AND f.line_no = 0
)
