-- The requests are replayed one by one, carrying the names taken so far.
WITH RECURSIVE requests AS (
    SELECT row_number() OVER (ORDER BY received_at, request_id) AS turn, request_id, email,
           nullif(username, '') AS username, coalesce(email, '') != '' AND coalesce(password, '') != '' AS complete
    FROM auth_requests
    WHERE route = 'register'
), replay AS (
    SELECT 0::BIGINT AS turn, false AS accepted,
           coalesce(list(email), []) AS emails, coalesce(list(username), []) AS usernames
    FROM accounts
    UNION ALL
    SELECT requests.turn,
           complete AND NOT list_contains(emails, email) AND NOT coalesce(list_contains(usernames, username), false)
               AS succeeds,
           if(succeeds, list_append(emails, email), emails),
           if(succeeds, list_append(usernames, username), usernames)
    FROM replay JOIN requests ON requests.turn = replay.turn + 1
)
SELECT request_id, email, username, CASE WHEN accepted THEN 201 WHEN complete THEN 409 ELSE 400 END AS outcome,
       if(accepted, (SELECT coalesce(max(account_id), 0) FROM accounts) + count(*) FILTER (accepted) OVER so_far, NULL)
           AS account_id
FROM requests JOIN replay USING (turn)
WINDOW so_far AS (ORDER BY turn)
