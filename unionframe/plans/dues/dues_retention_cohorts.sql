-- Members by first month, and how many have a row in each later month or after it.
WITH m AS (SELECT uuid, min(time_period) AS cohort, max(time_period) AS last FROM dues_rows GROUP BY uuid),
months AS (SELECT DISTINCT time_period AS month FROM dues_rows)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS members,
       count(*) FILTER (WHERE last >= month) AS remaining, count(*) FILTER (WHERE last >= month) / count(*) AS retention
FROM m JOIN months ON month >= cohort GROUP BY cohort, month
