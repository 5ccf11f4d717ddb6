SELECT seq, any_value(message) AS message, any_value(({{words}}))::INTEGER AS words
FROM chat_lines GROUP BY seq
