SELECT cluster_id, ticket_id, count(*) AS runs, min(run_id) AS first_run, max(run_id) AS last_run,
       sum(request_count)::BIGINT AS request_count, arg_max(summary, run_id) AS summary,
       arg_max(priority, run_id) AS priority, arg_max(firewall_action, run_id) AS firewall_action
FROM ticket_facts LEFT JOIN open_tickets USING (cluster_id)
GROUP BY cluster_id, ticket_id
