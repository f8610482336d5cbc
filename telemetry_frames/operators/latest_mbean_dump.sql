-- For each process and whole UTC hour of its dumping life, the latest dump at or before that hour.
WITH typed AS (
    SELECT DISTINCT emitter_id, snapshot_ts, object_name, attribute
    FROM mbeans
    WHERE value IS NOT NULL
      AND (regexp_full_match(trim(value, E' \t\n\r'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           OR trim(value, E' \t\n\r') IN ('NaN', 'Infinity', '-Infinity')
           OR lower(trim(value, E' \t\n\r')) IN ('true', 'false'))
), dumps AS (
    SELECT emitter_id, snapshot_ts, count(*) AS n_values FROM typed GROUP BY ALL
), span AS (
    SELECT emitter_id, (min(epoch_us(snapshot_ts)) + 3599999999) // 3600000000 AS first_h,
           max(epoch_us(snapshot_ts)) // 3600000000 AS last_h
    FROM dumps GROUP BY ALL
), hours AS (
    SELECT emitter_id, unnest(generate_series(first_h, last_h)) AS h FROM span WHERE first_h <= last_h
)
SELECT h.emitter_id, make_timestamptz(h.h * 3600000000) AS "at", d.snapshot_ts AS dump_ts, d.n_values
FROM hours h
JOIN dumps d ON d.emitter_id = h.emitter_id
 AND d.snapshot_ts = (SELECT max(snapshot_ts) FROM dumps x
                      WHERE x.emitter_id = h.emitter_id AND epoch_us(x.snapshot_ts) <= h.h * 3600000000)
