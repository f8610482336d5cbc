-- Observations per process, those received at or after the end of their 10-second period, worst delay.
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
)
SELECT emitter_id, count(*) AS n_obs,
       count(*) FILTER (WHERE epoch_us(received_at) >= (floor(epoch_us(ts) / 10000000) + 1) * 10000000) AS n_missed,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM clean GROUP BY emitter_id
