SELECT DISTINCT * FROM task_ends
