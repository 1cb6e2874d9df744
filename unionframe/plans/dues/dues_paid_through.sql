-- Balance per member, and the last of their cycles whose dues, oldest first, are covered by all payments.
WITH c AS (
    SELECT uuid, time_period, cycle, sum(dues_rate) AS dues, sum(paid_dues) AS paid FROM dues_rows GROUP BY ALL
),
m AS (SELECT uuid, sum(dues) AS dues_total, sum(paid) AS paid_total FROM c GROUP BY uuid),
owed AS (
    SELECT a.uuid, a.time_period, a.cycle, sum(b.dues) AS due
    FROM c a JOIN c b ON a.uuid = b.uuid AND (b.time_period, b.cycle) <= (a.time_period, a.cycle) GROUP BY ALL
)
SELECT uuid, CAST(any_value(dues_total) AS DECIMAL(29,2)) AS dues_total, CAST(any_value(paid_total) AS DECIMAL(29,2)) AS paid_total,
       CAST(any_value(dues_total - paid_total) AS DECIMAL(29,2)) AS arrears,
       max(time_period) FILTER (WHERE due <= paid_total) AS paid_through_period,
       arg_max(cycle, (time_period, cycle)) FILTER (WHERE due <= paid_total) AS paid_through_cycle,
       count(*) FILTER (WHERE due > paid_total) AS unpaid_cycles
FROM owed JOIN m USING (uuid) GROUP BY uuid
