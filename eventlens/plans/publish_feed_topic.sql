-- Behaviour rows rendered as comma-separated text, nulls as empty fields.
WITH b AS (SELECT DISTINCT * FROM user_behavior)
SELECT seq, coalesce(user_id::VARCHAR, '') || ',' || coalesce(item_id::VARCHAR, '') || ',' || coalesce(category_id::VARCHAR, '')
            || ',' || coalesce(behavior, '') || ',' || coalesce(epoch_s::VARCHAR, '') AS value
FROM b
