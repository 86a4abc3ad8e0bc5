-- Per user of order_future: distinct past orders to five countries and four continents.
WITH h AS (SELECT DISTINCT * FROM order_history),
users AS (SELECT DISTINCT userid FROM order_future)
SELECT u.userid,
       count(*) FILTER (WHERE h.country = 'Japan') AS japan_count,
       count(*) FILTER (WHERE h.country = 'United States') AS united_states_count,
       count(*) FILTER (WHERE h.country = 'Australia') AS australia_count,
       count(*) FILTER (WHERE h.country = 'Singapore') AS singapore_count,
       count(*) FILTER (WHERE h.country = 'Thailand') AS thailand_count,
       count(*) FILTER (WHERE h.continent = 'Asia') AS asia_count,
       count(*) FILTER (WHERE h.continent = 'Europe') AS europe_count,
       count(*) FILTER (WHERE h.continent = 'Oceania') AS oceania_count,
       count(*) FILTER (WHERE h.continent = 'North America') AS north_america_count
FROM users u LEFT JOIN h ON h.userid = u.userid
GROUP BY u.userid
