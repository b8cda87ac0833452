-- The daily derivation as one CTE per step, over `seeded` (distinct roster rows) and `merged`
-- (first-file-wins punches). Each step reads the rows the previous step left.
live AS (
    SELECT employee_id, work_date, substr(clock, 1, 2) || ':' || substr(clock, 3, 2) AS clock, direction FROM merged
),
day_clocks AS (
    SELECT employee_id, work_date,
           min(clock) FILTER (WHERE direction = 0) AS first_in,
           max(clock) FILTER (WHERE direction = 1) AS last_out
    FROM live GROUP BY employee_id, work_date
),
areas AS (
    SELECT cost_center, area, area_code FROM (
        SELECT *, row_number() OVER (PARTITION BY cost_center ORDER BY area DESC NULLS LAST, area_code DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM area_map)) WHERE rn = 1
),
reasons AS (
    SELECT absence_code, reason, presence FROM (
        SELECT *, row_number() OVER (PARTITION BY absence_code ORDER BY reason DESC NULLS LAST, presence DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM absence_codes)) WHERE rn = 1
),
shifts AS (
    SELECT schedule_code, max(shift) AS shift FROM schedule_codes GROUP BY schedule_code
),
s_seed AS (
    SELECT employee_id, full_name, cost_center, worker_type, schedule_code, absence_code,
           CAST(NULL AS VARCHAR) AS clock_in, CAST(NULL AS VARCHAR) AS clock_out,
           CAST(NULL AS INTEGER) AS month, CAST(NULL AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS shift,
           CAST(NULL AS VARCHAR) AS area, CAST(NULL AS VARCHAR) AS presence, CAST(NULL AS VARCHAR) AS reason,
           CAST(NULL AS VARCHAR) AS worker_class, plant, work_date, CAST(NULL AS VARCHAR) AS shift_note,
           CAST(NULL AS INTEGER) AS swap_quantity, CAST(NULL AS VARCHAR) AS area_code
    FROM seeded
),
s_calendar AS (
    SELECT * REPLACE (CAST(month(work_date) AS INTEGER) AS month, CAST(year(work_date) AS INTEGER) AS year) FROM s_seed
),
s_area AS (
    SELECT s.* REPLACE (CASE WHEN a.cost_center IS NOT NULL THEN a.area ELSE s.area END AS area,
                        CASE WHEN a.cost_center IS NOT NULL THEN a.area_code ELSE s.area_code END AS area_code)
    FROM s_calendar s LEFT JOIN areas a ON s.cost_center = a.cost_center
),
s_blank AS (
    SELECT * REPLACE (CASE WHEN trim(clock_in) = '' THEN NULL ELSE clock_in END AS clock_in,
                      CASE WHEN trim(clock_out) = '' THEN NULL ELSE clock_out END AS clock_out) FROM s_area
),
s_in AS (
    SELECT * REPLACE (
        CASE WHEN fill THEN first_in ELSE clock_in END AS clock_in,
        CASE WHEN fill THEN 'O' ELSE presence END AS presence,
        CASE WHEN fill THEN 'Obecny' ELSE reason END AS reason,
        CASE WHEN fill THEN '700' ELSE absence_code END AS absence_code)
    FROM (SELECT s.*, c.first_in, coalesce((s.clock_in IS NULL OR s.clock_in = '') AND c.first_in IS NOT NULL, false) AS fill
          FROM s_blank s LEFT JOIN day_clocks c ON s.employee_id = c.employee_id AND s.work_date = c.work_date)
),
s_out AS (
    SELECT s.* EXCLUDE (first_in, fill) REPLACE (
        CASE WHEN s.clock_in IS NOT NULL AND c.last_out IS NOT NULL THEN c.last_out ELSE s.clock_out END AS clock_out)
    FROM s_in s LEFT JOIN day_clocks c ON s.employee_id = c.employee_id AND s.work_date = c.work_date
),
s_class AS (
    SELECT * REPLACE (CASE WHEN worker_type IS NULL THEN worker_class WHEN worker_type = '1' THEN 'POSR.PROD.'
                           WHEN worker_type = '2' THEN 'BEZP.PROD.' ELSE 'PRAC.UMYS.' END AS worker_class) FROM s_out
),
s_absence AS (
    SELECT * EXCLUDE (k_reason, k_presence) REPLACE (CASE WHEN hit THEN k_reason ELSE reason END AS reason,
                                                     CASE WHEN hit THEN k_presence ELSE presence END AS presence)
    FROM (SELECT s.*, k.reason AS k_reason, k.presence AS k_presence,
                 coalesce(s.absence_code <> '0' AND k.absence_code IS NOT NULL, false) AS hit
          FROM s_class s LEFT JOIN reasons k ON s.absence_code = k.absence_code)
),
r1 AS (
    SELECT * EXCLUDE (hit) REPLACE (CASE WHEN absence_code = '0' THEN NULL ELSE presence END AS presence,
                                            CASE WHEN absence_code = '0' THEN NULL ELSE reason END AS reason) FROM s_absence
),
r2 AS (
    SELECT * REPLACE (CASE WHEN f THEN 'W' ELSE presence END AS presence, CASE WHEN f THEN 'Z_WOLNE' ELSE reason END AS reason,
                      CASE WHEN f THEN '1' ELSE shift END AS shift, CASE WHEN f THEN '703' ELSE absence_code END AS absence_code)
    FROM (SELECT *, coalesce(schedule_code IN ('900', '901', '902') AND clock_in IS NULL AND absence_code = '0', false) AS f FROM r1)
),
r3 AS (
    SELECT * EXCLUDE (f) REPLACE (CASE WHEN g THEN '701' ELSE absence_code END AS absence_code,
                                  CASE WHEN g THEN 'Zwiazki' ELSE reason END AS reason, CASE WHEN g THEN 'O' ELSE presence END AS presence,
                                  CASE WHEN g THEN '1' ELSE shift END AS shift, CASE WHEN g THEN 'ZWIAZKI' ELSE area END AS area)
    FROM (SELECT *, coalesce(plant IN ('158', '175') AND starts_with(cost_center, '3') AND clock_in IS NULL, false) AS g FROM r2)
),
r4 AS (
    SELECT * EXCLUDE (g) REPLACE (CASE WHEN f THEN '702' ELSE absence_code END AS absence_code,
                                  CASE WHEN f THEN 'Obecny' ELSE reason END AS reason, CASE WHEN f THEN 'O' ELSE presence END AS presence)
    FROM (SELECT *, coalesce(presence IS NULL AND starts_with(cost_center, '99'), false) AS f FROM r3)
),
r1b AS (
    SELECT * EXCLUDE (f) REPLACE (CASE WHEN absence_code = '0' THEN NULL ELSE presence END AS presence,
                                  CASE WHEN absence_code = '0' THEN NULL ELSE reason END AS reason) FROM r4
),
r5 AS (
    SELECT * REPLACE (CASE WHEN clock_in IS NOT NULL THEN 'O' ELSE presence END AS presence,
                      CASE WHEN clock_in IS NOT NULL THEN 'Obecny' ELSE reason END AS reason,
                      CASE WHEN clock_in IS NOT NULL THEN '700' ELSE absence_code END AS absence_code) FROM r1b
),
r6 AS (
    SELECT * REPLACE (CASE WHEN f THEN 'O' ELSE presence END AS presence, CASE WHEN f THEN 'Obecny' ELSE reason END AS reason,
                      CASE WHEN f THEN '700' ELSE absence_code END AS absence_code)
    FROM (SELECT *, coalesce(schedule_code = '888', false) AS f FROM r5)
),
r7 AS (
    SELECT * EXCLUDE (f) REPLACE (CASE WHEN g THEN 'O' ELSE presence END AS presence, CASE WHEN g THEN 'Obecny' ELSE reason END AS reason,
                                  CASE WHEN g THEN '700' ELSE absence_code END AS absence_code)
    FROM (SELECT *, coalesce(plant IN ('158', '175') AND presence IS NULL AND worker_class = 'PRAC.UMYS.', false) AS g FROM r6)
),
s_shift AS (
    SELECT s.* EXCLUDE (g) REPLACE (CASE WHEN s.shift_note IS NULL AND k.schedule_code IS NOT NULL THEN k.shift ELSE s.shift END AS shift)
    FROM r7 s LEFT JOIN shifts k ON s.schedule_code = k.schedule_code
),
day_keys AS (SELECT DISTINCT employee_id, work_date FROM s_shift),
swaps AS (
    SELECT employee_id, work_date, swap_shift, quantity FROM (
        SELECT k.employee_id, k.work_date, d.swap_shift, d.quantity,
               row_number() OVER (PARTITION BY k.employee_id, k.work_date
                                  ORDER BY d.valid_from DESC NULLS LAST, d.swap_shift DESC NULLS LAST, d.quantity DESC NULLS LAST) AS rn
        FROM day_keys k JOIN delegations d ON d.employee_id = k.employee_id AND k.work_date BETWEEN d.valid_from AND d.valid_to
        WHERE upper(rtrim(d.kind)) = 'ZAMIANA ZMIAN') WHERE rn = 1
),
s_swap AS (
    SELECT s.* REPLACE (CASE WHEN w.employee_id IS NOT NULL THEN w.swap_shift ELSE s.shift END AS shift,
                        CASE WHEN w.employee_id IS NOT NULL THEN w.quantity ELSE s.swap_quantity END AS swap_quantity,
                        CASE WHEN w.employee_id IS NOT NULL THEN 'ZAMIANA ZMIAN' ELSE s.shift_note END AS shift_note)
    FROM s_shift s LEFT JOIN swaps w ON s.employee_id = w.employee_id AND s.work_date = w.work_date
),
r8 AS (
    SELECT * REPLACE (CASE WHEN coalesce(clock_in IS NOT NULL AND try_cast(left(clock_in, 2) AS INTEGER) < 13 AND presence = 'O'
                                         AND starts_with(schedule_code, '90'), false) THEN '1' ELSE shift END AS shift) FROM s_swap
),
exemptions AS (
    SELECT DISTINCT k.employee_id, k.work_date
    FROM r8 k JOIN delegations d ON d.employee_id = k.employee_id AND k.work_date BETWEEN d.valid_from AND d.valid_to
    WHERE k.worker_class = 'BEZP.PROD.' AND upper(rtrim(d.kind)) <> 'ZAMIANA ZMIAN'
      AND (d.unit <> d.previous_unit OR (d.unit = d.previous_unit AND upper(rtrim(d.kind)) NOT IN ('POMIEDZY KZT', 'DO KZO', 'DO KZT')))
),
r9_input AS (
    SELECT s.*, left(s.clock_in, 2) AS h, (s.shift_note IS NULL AND x.employee_id IS NULL) AS guard
    FROM r8 s LEFT JOIN exemptions x ON s.employee_id = x.employee_id AND s.work_date = x.work_date
),
r9_new AS (
    SELECT *, CASE
        WHEN shift = '2' AND h = '05' THEN '1' WHEN shift = '3' AND h = '05' THEN '1'
        WHEN shift = '1' AND h = '13' THEN '2' WHEN shift = '3' AND h = '13' THEN '2'
        WHEN shift = '1' AND h = '21' THEN '3' WHEN shift = '2' AND h = '21' THEN '3'
        WHEN guard AND shift = '2' AND h = '06' THEN '1' WHEN guard AND shift = '3' AND h = '06' THEN '1'
        WHEN guard AND shift = '1' AND h = '14' THEN '2' WHEN guard AND shift = '3' AND h = '14' THEN '2'
        WHEN guard AND shift = '1' AND h = '22' THEN '3' WHEN guard AND shift = '3' AND h = '22' THEN '3'
    END AS new_shift FROM r9_input
),
r9 AS (
    SELECT * EXCLUDE (h, guard, new_shift) REPLACE (coalesce(new_shift, shift) AS shift,
        CASE WHEN new_shift IS NOT NULL THEN 'INNA ZMIANA' ELSE shift_note END AS shift_note) FROM r9_new
),
r10 AS (
    SELECT * REPLACE (CASE WHEN plant = '175' THEN 'BUD.TL.' ELSE area END AS area) FROM r9
)
