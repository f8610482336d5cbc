-- Counter totals with the producing process's identity and role; totals without a known process stay.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY emitter_id, seq
                                 ORDER BY received_at, value DESC NULLS LAST, raw_name DESC) AS rn
    FROM observations
), clean AS (
    SELECT emitter_id, raw_name, kind, ts, seq, value, received_at
    FROM ranked
    WHERE rn = 1
      AND kind IN ('counter', 'gauge', 'histogram', 'meter', 'timer')
      AND value IS NOT NULL
      AND (kind = 'gauge' OR NOT (isnan(value) OR isinf(value)))
), totals AS (
    SELECT emitter_id, raw_name, sum(value) AS value FROM clean WHERE kind = 'counter' GROUP BY ALL
)
SELECT t.emitter_id, t.raw_name, t.value, e.namespace, e.app_id, e.app_name, e.executor_id,
       CASE WHEN e.app_id IS NOT NULL AND e.executor_id IN ('driver', '<driver>') THEN 'driver'
            WHEN e.app_id IS NOT NULL AND e.executor_id IS NOT NULL THEN 'executor'
            ELSE 'unknown' END AS role
FROM totals t LEFT JOIN emitters e USING (emitter_id)
