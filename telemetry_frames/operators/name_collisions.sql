-- Families fed by two or more raw names, the surviving (greatest) source and the samples of the others.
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
), families AS (
    SELECT emitter_id, raw_name AS source_name,
           regexp_replace(regexp_replace(raw_name, '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS family,
           CASE WHEN kind IN ('counter', 'gauge') THEN 'gauge' WHEN kind = 'meter' THEN 'counter'
                ELSE 'summary' END AS type,
           CASE WHEN kind IN ('histogram', 'timer') THEN 7 ELSE 1 END AS n_samples
    FROM (SELECT DISTINCT emitter_id, raw_name, kind FROM clean)
)
SELECT emitter_id, family, type, list_sort(list(source_name)) AS sources, max(source_name) AS survivor,
       sum(n_samples) - arg_max(n_samples, source_name) AS n_lost_samples
FROM families GROUP BY emitter_id, family, type
HAVING count(*) >= 2
