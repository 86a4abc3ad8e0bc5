-- Fold of each training user: first 8 hex digits of md5('2017:<userid>') mod 5.
SELECT userid,
       CAST(('0x' || substr(md5('2017:' || CAST(userid AS VARCHAR)), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT userid FROM order_future WHERE split = 'train')
