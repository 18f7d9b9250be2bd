WITH domestic AS (SELECT freight FROM trade_orders WHERE ship_country = 'USA'),
abroad AS (SELECT order_id, ship_country, freight FROM trade_orders WHERE ship_country <> 'USA')
SELECT 'any' AS quantifier, * FROM abroad WHERE freight > ANY (FROM domestic)
UNION ALL
SELECT 'all', * FROM abroad WHERE freight > ALL (FROM domestic)
