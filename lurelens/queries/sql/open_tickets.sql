SELECT cluster_id, max(ticket_id) AS ticket_id FROM tracker_tickets WHERE closed_at IS NULL GROUP BY cluster_id
