-- Push job: expanded namespace when set, else the app id, or 'unknown' for processes of unknown role.
WITH marked AS (
    SELECT *, replace(replace(replace(namespace, '${spark.app.name}', chr(1)), '${spark.app.id}', chr(2)),
                      '${spark.executor.id}', chr(3)) AS ns,
           CASE WHEN app_id IS NOT NULL AND executor_id IN ('driver', '<driver>') THEN 'driver'
                WHEN app_id IS NOT NULL AND executor_id IS NOT NULL THEN 'executor'
                ELSE 'unknown' END AS role
    FROM emitters
)
SELECT emitter_id, role,
       coalesce(replace(replace(replace(ns, chr(1), coalesce(app_name, '${spark.app.name}')),
                                chr(2), coalesce(app_id, '${spark.app.id}')),
                        chr(3), coalesce(executor_id, '${spark.executor.id}')),
                CASE WHEN role = 'unknown' THEN 'unknown' ELSE app_id END) AS job
FROM marked
