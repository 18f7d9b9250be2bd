SELECT feed_id, old_code, if(fits, rpad(code, 5, ' '), NULL) AS new_code, fits
FROM (
    SELECT DISTINCT feed_id, customer_id AS old_code, rtrim(customer_id, ' ') AS code,
           coalesce(length(code) <= 5, true) AS fits
    FROM order_feed
)
