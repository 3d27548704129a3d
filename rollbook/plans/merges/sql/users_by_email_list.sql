SELECT DISTINCT request_id, email, id AS user_id, nickname
FROM listed_emails JOIN users ON email = piece WHERE piece <> ''
