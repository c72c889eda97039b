WITH numbered AS (
    SELECT *, if(ticket_id IS NULL, min(run_id) OVER runs, NULL) AS opened_run,
           row_number() OVER runs - if(ticket_id IS NULL, 1, 0) AS update_no
    FROM ticket_facts LEFT JOIN open_tickets USING (cluster_id)
    WINDOW runs AS (PARTITION BY cluster_id ORDER BY run_id)
)
SELECT run_id, cluster_id, if(update_no = 0, 'create', 'update') AS operation, ticket_id, opened_run, update_no,
       summary, priority
FROM numbered
