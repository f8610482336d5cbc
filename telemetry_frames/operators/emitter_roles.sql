-- Role of every process from its application and executor ids (exact text).
SELECT emitter_id,
       CASE WHEN app_id IS NOT NULL AND executor_id IN ('driver', '<driver>') THEN 'driver'
            WHEN app_id IS NOT NULL AND executor_id IS NOT NULL THEN 'executor'
            ELSE 'unknown' END AS role
FROM emitters
