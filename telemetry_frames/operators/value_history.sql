-- Stretches of unchanged value of every counter, meter and gauge.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY emitter_id, seq
                                 ORDER BY received_at, value DESC NULLS LAST, raw_name DESC) AS rn
    FROM observations
), moments AS (
    SELECT emitter_id, raw_name, kind, ts, sum(value) AS step, arg_max(value, seq) AS reading
    FROM ranked
    WHERE rn = 1 AND value IS NOT NULL
      AND (kind = 'gauge' OR kind IN ('counter', 'meter') AND NOT (isnan(value) OR isinf(value)))
    GROUP BY ALL
), reached AS (
    SELECT *, CASE WHEN kind = 'gauge' THEN reading ELSE sum(CASE WHEN kind = 'gauge' THEN 0 ELSE step END) OVER w END AS value
    FROM moments WINDOW w AS (PARTITION BY emitter_id, raw_name, kind ORDER BY ts)
), compared AS (
    SELECT *, row_number() OVER w AS place, lag(value) OVER w AS previous
    FROM reached WINDOW w AS (PARTITION BY emitter_id, raw_name, kind ORDER BY ts)
)
SELECT emitter_id, raw_name, kind, ts AS valid_from,
       lead(ts) OVER (PARTITION BY emitter_id, raw_name, kind ORDER BY ts) AS valid_to, value
FROM compared WHERE place = 1 OR value IS DISTINCT FROM previous
