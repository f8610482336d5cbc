-- Namespace with ${spark.app.name}, ${spark.app.id} and ${spark.executor.id} substituted once;
-- tokens are first swapped for control characters so substituted text is not expanded again.
WITH marked AS (
    SELECT emitter_id, app_name, app_id, executor_id,
           replace(replace(replace(namespace, '${spark.app.name}', chr(1)), '${spark.app.id}', chr(2)),
                   '${spark.executor.id}', chr(3)) AS ns
    FROM emitters
)
SELECT emitter_id,
       replace(replace(replace(ns, chr(1), coalesce(app_name, '${spark.app.name}')),
                       chr(2), coalesce(app_id, '${spark.app.id}')),
               chr(3), coalesce(executor_id, '${spark.executor.id}')) AS namespace
FROM marked
