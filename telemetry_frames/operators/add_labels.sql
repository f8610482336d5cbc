-- Exported samples with label1=val1 and label2=val2 appended after their own labels.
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
), scalar AS (
    SELECT emitter_id, raw_name, kind, sum(value) AS s, arg_max(value, (epoch_us(ts), seq)) AS latest
    FROM clean WHERE kind IN ('counter', 'meter', 'gauge') GROUP BY ALL
), summ AS (
    SELECT emitter_id, raw_name, kind, count(*) AS n, list_sort(list(CASE WHEN kind = 'timer' THEN value / 1e9 ELSE value END)) AS v
    FROM clean WHERE kind IN ('histogram', 'timer') GROUP BY ALL
), samples AS (
    SELECT emitter_id, raw_name, kind, f, CASE WHEN kind = 'meter' THEN f || '_total' ELSE f END AS name,
           []::STRUCT(name VARCHAR, value VARCHAR)[] AS labels,
           CASE WHEN kind = 'gauge' THEN latest ELSE s END AS value
    FROM (SELECT *, regexp_replace(regexp_replace(raw_name, '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS f FROM scalar)
    UNION ALL
    SELECT emitter_id, raw_name, kind, f, f, [{'name': 'quantile', 'value': q.q}], q.value
    FROM (SELECT *, regexp_replace(regexp_replace(raw_name, '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS f,
                 unnest([{'q': '0.5', 'value': v[least((n * 5) // 10, n - 1) + 1]},
                         {'q': '0.75', 'value': v[least((n * 75) // 100, n - 1) + 1]},
                         {'q': '0.95', 'value': v[least((n * 95) // 100, n - 1) + 1]},
                         {'q': '0.98', 'value': v[least((n * 98) // 100, n - 1) + 1]},
                         {'q': '0.99', 'value': v[least((n * 99) // 100, n - 1) + 1]},
                         {'q': '0.999', 'value': v[least((n * 999) // 1000, n - 1) + 1]}]) AS q
          FROM summ)
    UNION ALL
    SELECT emitter_id, raw_name, kind, f, f || '_count', [], CAST(n AS DOUBLE)
    FROM (SELECT *, regexp_replace(regexp_replace(raw_name, '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS f FROM summ)
), exported AS (
    SELECT emitter_id, raw_name AS source_name, f AS family,
           CASE WHEN kind IN ('counter', 'gauge') THEN 'gauge' WHEN kind = 'meter' THEN 'counter' ELSE 'summary' END
               AS type,
           name, labels, value
    FROM samples
)
SELECT emitter_id, source_name, family, type, name,
       list_concat(labels, [{'name': 'label1', 'value': 'val1'}, {'name': 'label2', 'value': 'val2'}]) AS labels,
       value
FROM exported
