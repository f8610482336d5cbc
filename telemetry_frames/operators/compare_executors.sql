-- Exact median and 95th percentile of every executor's timers beside those of all executors of its run.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY emitter_id, seq
                                 ORDER BY received_at, value DESC NULLS LAST, raw_name DESC) AS rn
    FROM observations
), timers AS (
    SELECT emitter_id, raw_name, value / 1e9 AS value
    FROM ranked WHERE rn = 1 AND kind = 'timer' AND value IS NOT NULL AND NOT (isnan(value) OR isinf(value))
), marked AS (
    SELECT *, replace(replace(replace(namespace, '${spark.app.name}', chr(1)), '${spark.app.id}', chr(2)),
                      '${spark.executor.id}', chr(3)) AS ns
    FROM emitters WHERE app_id IS NOT NULL AND executor_id NOT IN ('driver', '<driver>')
), executors AS (
    SELECT emitter_id, app_id, app_name, executor_id,
           coalesce(nullif(replace(replace(replace(ns, chr(1), coalesce(app_name, '${spark.app.name}')), chr(2), app_id),
                                   chr(3), executor_id), ''), app_id) || '.' AS prefix
    FROM marked
), unprefixed AS (
    SELECT e.*, value, CASE WHEN starts_with(raw_name, prefix) THEN substr(raw_name, length(prefix) + 1) ELSE raw_name END AS name
    FROM timers JOIN executors e USING (emitter_id)
), named AS (
    SELECT app_id, app_name, emitter_id, value,
           CASE WHEN starts_with(name, executor_id || '.') THEN substr(name, length(executor_id) + 2) ELSE name END AS metric
    FROM unprefixed
), own AS (
    SELECT app_id, app_name, emitter_id, metric, count(*) AS n, list_sort(list(value)) AS v FROM named GROUP BY ALL
), whole AS (
    SELECT app_id, app_name, metric, count(*) AS n, list_sort(list(value)) AS v FROM named GROUP BY ALL
)
SELECT o.app_id, o.app_name, o.emitter_id, o.metric,
       o.n AS count, o.v[o.n // 2 + 1] AS p50, o.v[least(o.n * 95 // 100, o.n - 1) + 1] AS p95,
       w.n AS run_count, w.v[w.n // 2 + 1] AS run_p50, w.v[least(w.n * 95 // 100, w.n - 1) + 1] AS run_p95,
       row_number() OVER (PARTITION BY o.app_id, o.app_name, o.metric ORDER BY o.v[o.n // 2 + 1] DESC, o.emitter_id) AS position
FROM own o JOIN whole w ON o.app_id = w.app_id AND o.metric = w.metric AND o.app_name IS NOT DISTINCT FROM w.app_name
