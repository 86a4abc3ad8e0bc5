-- Per user: distinct order times plus the latest action time, with gaps.
WITH points AS (
    SELECT userid, orderTime AS point FROM order_history
    UNION
    SELECT userid, max(actionTime) FROM user_action GROUP BY userid
)
SELECT userid, point, point - lag(point) OVER (PARTITION BY userid ORDER BY point) AS gap
FROM points
