-- Per submission: rows, bad member statuses, template columns NULL in every
-- row (sorted), and whether it passed.
WITH g AS (
    SELECT employer_code, submitted_on, count(*) AS rows,
           count(*) FILTER (WHERE member_status IS NULL OR member_status NOT IN ('Active', 'AFP', 'Non-Member')) AS bad_member_status,
           list_sort(list_filter([
               CASE WHEN count(id_value) = 0 THEN 'id_value' END,
               CASE WHEN count(first_name) = 0 THEN 'first_name' END,
               CASE WHEN count(middle_name) = 0 THEN 'middle_name' END,
               CASE WHEN count(last_name) = 0 THEN 'last_name' END,
               CASE WHEN count(member_status) = 0 THEN 'member_status' END,
               CASE WHEN count(dues_deducted) = 0 THEN 'dues_deducted' END,
               CASE WHEN count(no_dues_reason) = 0 THEN 'no_dues_reason' END,
               CASE WHEN count(rate_of_pay) = 0 THEN 'rate_of_pay' END,
               CASE WHEN count(job_title) = 0 THEN 'job_title' END,
               CASE WHEN count(work_location) = 0 THEN 'work_location' END,
               CASE WHEN count(reporting_location) = 0 THEN 'reporting_location' END,
               CASE WHEN count(shift) = 0 THEN 'shift' END,
               CASE WHEN count(mail_address_line_1) = 0 THEN 'mail_address_line_1' END,
               CASE WHEN count(city) = 0 THEN 'city' END,
               CASE WHEN count(state) = 0 THEN 'state' END,
               CASE WHEN count(zip) = 0 THEN 'zip' END,
               CASE WHEN count(hire_date) = 0 THEN 'hire_date' END,
               CASE WHEN count(local_number) = 0 THEN 'local_number' END,
               CASE WHEN count(birth_date) = 0 THEN 'birth_date' END,
               CASE WHEN count(employment_status) = 0 THEN 'employment_status' END
           ], lambda x: x IS NOT NULL)) AS empty_columns
    FROM employer_roster GROUP BY employer_code, submitted_on
)
SELECT *, bad_member_status = 0 AND len(empty_columns) = 0 AS passed FROM g
