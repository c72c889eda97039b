SELECT account_id, (row_number() OVER (ORDER BY account_id DESC))::INTEGER AS list_position, username, email,
       make_timestamp(epoch_us(created_at)) AS created_at
FROM accounts
QUALIFY list_position <= 100
