WITH logins AS (
    SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, client_ip, email,
           coalesce(email, '') != '' AND coalesce(password, '') != '' AS complete
    FROM auth_requests
    WHERE route = 'login'
)
SELECT request_id, received_at, client_ip, logins.email,
       CASE WHEN NOT complete THEN 'incomplete' WHEN account_id IS NULL THEN 'unknown' ELSE 'known' END AS outcome,
       account_id, username
FROM logins LEFT JOIN accounts ON accounts.email = if(complete, logins.email, NULL)
