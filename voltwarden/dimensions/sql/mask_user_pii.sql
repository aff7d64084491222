WITH shown AS (
    SELECT *, least(3, (length(phone_no) // 2 + 1) // 2) AS phone_head,
        least(4, length(phone_no) // 2 - phone_head) AS phone_tail,
        least(4, (length(id_no) // 2 + 1) // 2) AS id_head, least(2, length(id_no) // 2 - id_head) AS id_tail
    FROM user_master
)
SELECT user_id, dt,
    coalesce(if(length(user_name) > 1, user_name[:1] || '**', user_name || '*'), 'Unknown') AS user_name_mask,
    coalesce(left(phone_no, phone_head) || repeat('*', length(phone_no) - phone_head - phone_tail)
        || right(phone_no, phone_tail), 'Unknown') AS phone_mask,
    coalesce(left(id_no, id_head) || repeat('*', length(id_no) - id_head - id_tail) || right(id_no, id_tail),
        'Unknown') AS id_mask,
    coalesce(age, -1) AS age, coalesce(register_city, 'Unknown') AS register_city,
    coalesce(license_level, 'Unknown') AS license_level
FROM shown
