-- Cumulative counter value at the end of each UTC day, from the counter's first day to its process's last day.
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
), daily AS (
    SELECT emitter_id, raw_name, epoch_us(ts) // 86400000000 AS d, sum(value) AS s
    FROM clean WHERE kind = 'counter' GROUP BY ALL
), span AS (
    SELECT c.emitter_id, c.raw_name, min(c.d) AS first_d, any_value(e.last_d) AS last_d
    FROM daily c JOIN (SELECT emitter_id, max(epoch_us(ts)) // 86400000000 AS last_d FROM clean GROUP BY ALL) e
      USING (emitter_id)
    GROUP BY c.emitter_id, c.raw_name
), grid AS (
    SELECT emitter_id, raw_name, unnest(generate_series(first_d, last_d)) AS d FROM span
)
SELECT g.emitter_id, g.raw_name, make_timestamptz((g.d + 1) * 86400000000) AS day_end,
       (SELECT sum(s) FROM daily x WHERE x.emitter_id = g.emitter_id AND x.raw_name = g.raw_name AND x.d <= g.d)
           AS value
FROM grid g
