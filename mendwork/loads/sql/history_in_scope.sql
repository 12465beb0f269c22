-- The history of tasks in scope as it is stored, once per task row, and each row's site.
SELECT * EXCLUDE (object_key) FROM ${history_as_stored} JOIN ${tasks_in_scope} USING (object_key)
