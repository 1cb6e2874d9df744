-- Spells of unchanged state per person over an employer's consecutive rosters.
WITH subs AS (
    SELECT employer_code, submitted_on, row_number() OVER o AS nr, lead(submitted_on) OVER o AS next_on
    FROM (SELECT DISTINCT employer_code, submitted_on FROM employer_roster) WINDOW o AS (PARTITION BY employer_code ORDER BY submitted_on)
),
states AS (
    SELECT employer_code, id_value, submitted_on,
           CASE lower(trim(member_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '))
                WHEN 'active' THEN 'Active' WHEN 'afp' THEN 'AFP' WHEN 'non-member' THEN 'Non-Member' END AS member_status,
           nullif(trim(employment_status, chr(9) || chr(10) || chr(13) || chr(160) || ' '), '') AS employment_status,
           nullif(trim(job_title, chr(9) || chr(10) || chr(13) || chr(160) || ' '), '') AS job_title,
           TRY_CAST(nullif(regexp_extract(rate_of_pay, '([0-9]+(\.[0-9]+)?|\.[0-9]+)', 1), '') AS DECIMAL(10,2)) AS rate_of_pay
    FROM employer_roster
),
one AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY employer_code, id_value, submitted_on
        ORDER BY member_status NULLS FIRST, employment_status NULLS FIRST, job_title NULLS FIRST, rate_of_pay NULLS FIRST) = 1
),
runs AS (
    SELECT one.*, nr, next_on, nr - row_number() OVER (PARTITION BY one.employer_code, id_value, member_status, employment_status, job_title, rate_of_pay ORDER BY nr) AS run
    FROM one JOIN subs USING (employer_code, submitted_on)
)
SELECT employer_code, id_value, min(submitted_on) AS valid_from, arg_max_null(next_on, nr) AS valid_to,
       member_status, employment_status, job_title, rate_of_pay, count(*) AS submissions,
       CASE WHEN arg_max_null(next_on, nr) IS NULL THEN NULL
            WHEN (employer_code, id_value, arg_max_null(next_on, nr)) IN (SELECT (employer_code, id_value, submitted_on) FROM one) THEN 'changed'
            ELSE 'left' END AS end_reason
FROM runs GROUP BY employer_code, id_value, member_status, employment_status, job_title, rate_of_pay, run
