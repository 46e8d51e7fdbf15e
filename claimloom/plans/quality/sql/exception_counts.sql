SELECT message, count(*) AS cases, (row_number() OVER (ORDER BY count(*) DESC, message))::INTEGER AS position
FROM claim_messages
GROUP BY message
