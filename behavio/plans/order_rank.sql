-- Zero-based time order of each user's distinct orders, from both ends.
WITH h AS (SELECT DISTINCT * FROM order_history)
SELECT userid, orderid, orderTime,
       CAST(row_number() OVER (PARTITION BY userid ORDER BY orderTime, orderid) - 1 AS INTEGER) AS order_rank,
       CAST(row_number() OVER (PARTITION BY userid ORDER BY orderTime DESC, orderid DESC) - 1 AS INTEGER)
           AS order_rank_desc
FROM h
