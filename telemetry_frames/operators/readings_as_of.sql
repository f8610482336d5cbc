-- The readings table at 2026-11-05T00:00:00Z: sums, latest gauge values and exact six-quantile summaries.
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
), upto AS (
    SELECT * FROM clean WHERE ts <= TIMESTAMPTZ '2026-11-05 00:00:00+00'
), scalar AS (
    SELECT emitter_id, raw_name, kind, count(*) AS count, sum(value) AS s
    FROM upto WHERE kind IN ('counter', 'meter') GROUP BY ALL
), gauges AS (
    SELECT emitter_id, raw_name, kind, count(*) OVER w AS count, value,
           row_number() OVER (PARTITION BY emitter_id, raw_name, kind ORDER BY ts DESC, seq DESC) AS k
    FROM upto WHERE kind = 'gauge'
    WINDOW w AS (PARTITION BY emitter_id, raw_name, kind)
), summ AS (
    SELECT emitter_id, raw_name, kind, count(*) AS n, list_sort(list(CASE WHEN kind = 'timer' THEN value / 1e9 ELSE value END)) AS v
    FROM upto WHERE kind IN ('histogram', 'timer') GROUP BY ALL
)
SELECT emitter_id, TIMESTAMPTZ '2026-11-05 00:00:00+00' AS snapshot_ts, raw_name, kind, s AS value, count,
       NULL AS quantiles
FROM scalar
UNION ALL
SELECT emitter_id, TIMESTAMPTZ '2026-11-05 00:00:00+00', raw_name, kind, value, count, NULL FROM gauges WHERE k = 1
UNION ALL
SELECT emitter_id, TIMESTAMPTZ '2026-11-05 00:00:00+00', raw_name, kind, NULL, n,
       [{'q': '0.5', 'value': v[least((n * 5) // 10, n - 1) + 1]},
        {'q': '0.75', 'value': v[least((n * 75) // 100, n - 1) + 1]},
        {'q': '0.95', 'value': v[least((n * 95) // 100, n - 1) + 1]},
        {'q': '0.98', 'value': v[least((n * 98) // 100, n - 1) + 1]},
        {'q': '0.99', 'value': v[least((n * 99) // 100, n - 1) + 1]},
        {'q': '0.999', 'value': v[least((n * 999) // 1000, n - 1) + 1]}]
FROM summ
