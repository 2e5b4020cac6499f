-- Behaviour events with a usable time, each as it was first delivered.
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts FROM user_behavior WHERE ts > 0
GROUP BY user_id, item_id, category_id, behavior, ts
