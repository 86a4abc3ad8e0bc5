-- Distinct comments whose orderid appears in no order_history row.
SELECT DISTINCT c.userid, c.orderid, c.rating, c.tags, c.commentsKeyWords
FROM user_comment c
WHERE NOT EXISTS (SELECT 1 FROM order_history h WHERE h.orderid = c.orderid)
