SELECT lookup_id AS shipper_id, name AS shipper_name, count(order_id) AS referring_orders,
       if(referring_orders = 0, 'deleted', 'blocked') AS outcome
FROM lookups LEFT JOIN trade_orders ON ship_via = lookup_id
WHERE kind = 'shipper'
GROUP BY lookup_id, name
