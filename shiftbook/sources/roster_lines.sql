-- Roster lines parsed from hex text. Byte offsets: 0-4 employee, 6-35 name, 37-42 cost centre,
-- 44 worker type, 46-48 absence code, 50-59 date DD?MM?YYYY, 61-63 rota code, 65-67 plant.
-- latin1(x) and the two charset lists are filled in by reference_sql.py.
roster_fields AS (
    SELECT l.path, l.line_no, l.file_seq, l.content, l.h, length(l.h) / 2 AS n,
           regexp_full_match(substr(l.h, 1, 10), '(3[0-9]){5}') AS emp_ok,
           regexp_full_match(substr(l.h, 101, 4), '(3[0-9]){2}') AND regexp_full_match(substr(l.h, 107, 4), '(3[0-9]){2}')
               AND regexp_full_match(substr(l.h, 113, 8), '(3[0-9]){4}') AS date_digits,
           regexp_replace(substr(l.h, 1, 10), '3([0-9])', '\1', 'g') AS emp,
           regexp_replace(substr(l.h, 101, 4), '3([0-9])', '\1', 'g') AS dd,
           regexp_replace(substr(l.h, 107, 4), '3([0-9])', '\1', 'g') AS mm,
           regexp_replace(substr(l.h, 113, 8), '3([0-9])', '\1', 'g') AS yyyy,
           string_split({latin1:substr(l.h, 13, 60)}, ' ') AS name_pieces,
           {latin1:substr(l.h, 75, 12)} AS cost_center_raw,
           {latin1:substr(l.h, 89, 2)} AS worker_type_raw,
           trim({latin1:substr(l.h, 93, 6)}) AS absence_raw,
           {latin1:substr(l.h, 123, 6)} AS schedule_raw,
           {latin1:substr(l.h, 131, 6)} AS plant_raw
    FROM lines l JOIN routes r ON l.path = r.path
    WHERE r.kind = 'roster' AND NOT l.skipped
),
roster_parsed AS (
    SELECT *,
           CASE WHEN date_digits AND CAST(yyyy AS INTEGER) >= 1 THEN try_cast(yyyy || '-' || mm || '-' || dd AS DATE) END AS work_date,
           CASE
               WHEN n < 68 THEN 'short'
               WHEN NOT emp_ok THEN 'bad_number'
               WHEN NOT date_digits OR CAST(yyyy AS INTEGER) < 1 OR try_cast(yyyy || '-' || mm || '-' || dd AS DATE) IS NULL THEN 'bad_date'
           END AS reason
    FROM roster_fields
),
roster AS (
    SELECT path, line_no, file_seq, CAST(emp AS INTEGER) AS employee_id,
           rtrim(replace({surname:coalesce(name_pieces[1], '')}, '''', ' ') || ' ' || replace({first_name:coalesce(name_pieces[2], '')}, '''', ' ')) AS full_name,
           rtrim(cost_center_raw) AS cost_center, rtrim(worker_type_raw) AS worker_type, rtrim(schedule_raw) AS schedule_code,
           work_date,
           CASE WHEN regexp_full_match(absence_raw, '[0-9]+') THEN absence_raw ELSE '0' END AS absence_code,
           rtrim(plant_raw) AS plant
    FROM roster_parsed WHERE reason IS NULL
),
seeded AS (
    SELECT DISTINCT employee_id, full_name, cost_center, worker_type, schedule_code, work_date, plant, absence_code FROM roster
),
gate AS (
    SELECT path, file_seq, period, copied, expected, copied = expected AS ok
    FROM (
        SELECT path, file_seq, max(work_date) AS period, count(*) AS copied,
               count(*) FILTER (WHERE work_date = (SELECT max(work_date) FROM (SELECT DISTINCT path AS p2, employee_id, full_name, cost_center, worker_type, schedule_code, work_date, plant, absence_code FROM roster) x WHERE x.p2 = s.path)) AS expected
        FROM (SELECT DISTINCT path, file_seq, employee_id, full_name, cost_center, worker_type, schedule_code, work_date, plant, absence_code FROM roster) s
        GROUP BY path, file_seq
    )
)
