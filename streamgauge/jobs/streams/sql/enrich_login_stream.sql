-- Every login with its account, if it has one.
SELECT l.id, event_time, arrived_at, user_name, tier, a.id IS NOT NULL AS known
FROM login_events l LEFT JOIN accounts a ON a.id = l.id
