SELECT md5(user_id || dt::VARCHAR) AS user_sk, user_id, user_name[:1] || '**' AS user_name_mask,
    coalesce(MAP {1: '男', 2: '女'}[gender], '未知') AS gender, age,
    CASE WHEN age > 40 THEN '>40' WHEN age > 30 THEN '31-40' WHEN age > 19 THEN '20-30' WHEN age <= 19 THEN '<20'
        ELSE 'Unknown' END AS age_group,
    license_level, register_city, dt AS start_date, DATE '9999-12-31' AS end_date
FROM user_master WHERE dt = (SELECT min(dt) FROM user_master)
