-- Exact six-quantile summary of every histogram: sorted value at index min(floor(q*n), n-1).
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
), s AS (
    SELECT emitter_id, raw_name, count(*) AS n, list_sort(list(value)) AS v
    FROM clean WHERE kind = 'histogram'
    GROUP BY emitter_id, raw_name
)
SELECT emitter_id, raw_name, n AS count,
       v[least((n * 5) // 10, n - 1) + 1] AS p50,
       v[least((n * 75) // 100, n - 1) + 1] AS p75,
       v[least((n * 95) // 100, n - 1) + 1] AS p95,
       v[least((n * 98) // 100, n - 1) + 1] AS p98,
       v[least((n * 99) // 100, n - 1) + 1] AS p99,
       v[least((n * 999) // 1000, n - 1) + 1] AS p999
FROM s
