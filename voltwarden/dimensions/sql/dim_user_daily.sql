-- uses: mask_user_pii
WITH cleaned AS (
    SELECT masked.*, coalesce(MAP {1: '男', 2: '女'}[gender], '未知') AS gender
    FROM mask_user_pii masked JOIN user_master USING (user_id, dt)
),
openings AS (
    SELECT * FROM (SELECT *, [gender, age::VARCHAR, license_level, register_city] AS tracked FROM cleaned)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY dt)
)
SELECT md5(user_id || dt::VARCHAR) AS user_sk, user_id, user_name_mask, gender, age,
    ['Unknown', '<18', '18-25', '26-35', '36-45', '46-60', '>60'][
        1 + len([youngest FOR youngest IN [0, 18, 26, 36, 46, 61] IF age >= youngest])] AS age_group,
    license_level, register_city, dt AS start_date,
    coalesce(lead(dt) OVER (PARTITION BY user_id ORDER BY dt) - 1, DATE '9999-12-31') AS end_date
FROM openings
