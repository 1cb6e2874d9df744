-- Ids added and removed between each employer's consecutive submissions.
WITH s AS (SELECT DISTINCT employer_code, submitted_on, id_value FROM employer_roster WHERE id_value IS NOT NULL),
d AS (
    SELECT employer_code, submitted_on AS cur,
           lag(submitted_on) OVER (PARTITION BY employer_code ORDER BY submitted_on) AS prev
    FROM (SELECT DISTINCT employer_code, submitted_on FROM s)
),
cur AS (SELECT d.employer_code, d.cur, s.id_value FROM d JOIN s ON s.employer_code = d.employer_code AND s.submitted_on = d.cur WHERE d.prev IS NOT NULL),
prv AS (SELECT d.employer_code, d.cur, s.id_value FROM d JOIN s ON s.employer_code = d.employer_code AND s.submitted_on = d.prev)
SELECT employer_code, cur AS submitted_on, id_value, 'added' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
UNION ALL
SELECT employer_code, cur AS submitted_on, id_value, 'removed' AS change FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur)
