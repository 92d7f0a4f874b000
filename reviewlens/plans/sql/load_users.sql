SELECT DISTINCT user_id, name, member_since, fans
FROM users
WHERE user_id IS NOT NULL
