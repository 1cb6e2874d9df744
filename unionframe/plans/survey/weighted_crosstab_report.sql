-- Weighted column percentages of satisfaction by reported status, with a
-- total row and a pooled total column, on the full 7 x 3 grid in scale order.
WITH r AS (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at) = 1),
a AS (
    SELECT CASE lower(trim(satisfaction, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'very satisfied' THEN 'Very satisfied' WHEN 'satisfied' THEN 'Satisfied' WHEN 'neutral' THEN 'Neutral' WHEN 'dissatisfied' THEN 'Dissatisfied' WHEN 'very dissatisfied' THEN 'Very dissatisfied' WHEN 'not sure' THEN 'Not sure' END AS answer,
           CASE WHEN reported = 'Reported' THEN 'Reported' WHEN reported IS NULL THEN '(blank)' END AS column_label,
           weight
    FROM r
),
f AS (SELECT * FROM a WHERE answer IS NOT NULL AND weight IS NOT NULL AND column_label IS NOT NULL),
c AS (
    SELECT CASE WHEN grouping(answer) = 1 THEN 'Grand Total' ELSE answer END AS answer,
           CASE WHEN grouping(column_label) = 1 THEN 'Grand Total' ELSE column_label END AS column_label,
           sum(weight) AS w
    FROM f GROUP BY CUBE (answer, column_label)
),
grid AS (
    SELECT * FROM (VALUES ('Very satisfied', 0), ('Satisfied', 1), ('Neutral', 2), ('Dissatisfied', 3),
                          ('Very dissatisfied', 4), ('Not sure', 5), ('Grand Total', 6)) rows_(answer, ro),
                  (VALUES ('Reported', 0), ('(blank)', 1), ('Grand Total', 2)) cols_(column_label, co)
),
cells AS (
    SELECT g.answer, g.column_label, g.ro, g.co, coalesce(c.w, 0.0) AS weight_sum
    FROM grid g LEFT JOIN c ON c.answer = g.answer AND c.column_label = g.column_label
),
p AS (
    SELECT *, max(CASE WHEN answer = 'Grand Total' THEN weight_sum END) OVER (PARTITION BY column_label) AS col_total
    FROM cells
)
SELECT answer, column_label, weight_sum,
       CASE WHEN col_total > 0 THEN weight_sum / col_total * 100.0 END AS percent,
       CASE WHEN col_total > 0 THEN printf('%.2f%%', weight_sum / col_total * 100.0) END AS percent_text
FROM p ORDER BY ro, co
