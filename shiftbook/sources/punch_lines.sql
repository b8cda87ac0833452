-- Punch lines parsed from hex text (bytes 7-11 employee, 13-18 YYMMDD, 19-22 clock, 23-24 direction).
punch_fields AS (
    SELECT l.path, l.line_no, l.file_seq, l.content, l.h,
           length(l.h) / 2 AS n,
           regexp_full_match(substr(l.h, 15, 10), '(3[0-9]){5}') AND regexp_full_match(substr(l.h, 27, 24), '(3[0-9]){12}') AS digits_ok,
           regexp_replace(substr(l.h, 15, 10), '3([0-9])', '\1', 'g') AS emp,
           regexp_replace(substr(l.h, 27, 12), '3([0-9])', '\1', 'g') AS yymmdd,
           regexp_replace(substr(l.h, 39, 8), '3([0-9])', '\1', 'g') AS clock,
           regexp_replace(substr(l.h, 47, 4), '3([0-9])', '\1', 'g') AS dir
    FROM lines l JOIN routes r ON l.path = r.path
    WHERE r.kind = 'punch' AND NOT l.skipped
),
punch_parsed AS (
    SELECT *,
           CASE WHEN digits_ok THEN try_cast('20' || substr(yymmdd, 1, 2) || '-' || substr(yymmdd, 3, 2) || '-' || substr(yymmdd, 5, 2) AS DATE) END AS work_date,
           CASE
               WHEN n < 25 THEN 'short'
               WHEN NOT digits_ok THEN 'bad_number'
               WHEN try_cast('20' || substr(yymmdd, 1, 2) || '-' || substr(yymmdd, 3, 2) || '-' || substr(yymmdd, 5, 2) AS DATE) IS NULL THEN 'bad_date'
               WHEN substr(clock, 1, 2) > '23' OR substr(clock, 3, 2) > '59' THEN 'bad_clock'
           END AS reason
    FROM punch_fields
),
punches AS (
    SELECT path, line_no, file_seq, CAST(emp AS INTEGER) AS employee_id, work_date,
           CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
           clock, CAST(dir AS INTEGER) AS direction
    FROM punch_parsed WHERE reason IS NULL
),
merged AS (
    SELECT employee_id, work_date, year, month, clock, direction, file_seq
    FROM (
        SELECT *, min(file_seq) OVER (PARTITION BY employee_id, work_date, direction) AS first_seq
        FROM (SELECT DISTINCT employee_id, work_date, year, month, clock, direction, file_seq FROM punches)
    )
    WHERE file_seq = first_seq
)
