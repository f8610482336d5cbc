-- Latest reading of every gauge (greatest ts, then seq).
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
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY emitter_id, raw_name ORDER BY ts DESC, seq DESC) AS k
    FROM clean WHERE kind = 'gauge'
)
SELECT emitter_id, raw_name, value, ts FROM latest WHERE k = 1
