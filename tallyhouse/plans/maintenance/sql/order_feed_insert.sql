WITH trimmed AS (
    SELECT DISTINCT feed_id, order_id, customer_id, employee_id, ship_via,
           [nullif(trim(d, ' '), '') FOR d IN [order_date, required_date, shipped_date]] AS texts,
           nullif(trim(freight, ' '), '') AS amount
    FROM order_feed
),
typed AS (
    SELECT *,
           [if(regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001', TRY_CAST(t AS DATE), NULL)
            FOR t IN texts] AS dates,
           if(regexp_full_match(amount, '-?\d+(\.\d+)?'), TRY_CAST(amount AS DECIMAL(10, 2)), NULL)
               AS freight
    FROM trimmed
),
checked AS (
    SELECT *,
           CASE WHEN list_count(dates) < list_count(texts)
                     OR (amount IS NOT NULL AND freight IS NULL) THEN 'bad_type'
                WHEN list_count(dates) < 3 THEN 'missing_date'
                WHEN (customer_id IS NOT NULL
                      AND customer_id NOT IN (SELECT customer_id FROM trade_customers))
                  OR (employee_id IS NOT NULL
                      AND employee_id NOT IN (SELECT employee_id FROM employees))
                  OR (ship_via IS NOT NULL
                      AND ship_via NOT IN (SELECT lookup_id FROM lookups WHERE kind = 'shipper'))
                    THEN 'bad_reference' END AS fault
    FROM typed
),
decided AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN order_id IS NULL THEN 'inserted'
                WHEN order_id IN (SELECT order_id FROM trade_orders)
                  OR feed_id > min(feed_id) OVER (PARTITION BY order_id, fault) THEN 'duplicate_key'
                ELSE 'inserted' END AS outcome
    FROM checked
),
in_use (id) AS (
    SELECT 10247
    UNION ALL SELECT order_id FROM trade_orders
    UNION ALL SELECT order_id FROM decided WHERE outcome = 'inserted'
)
SELECT feed_id, outcome,
       coalesce(order_id, (SELECT max(id) FROM in_use)
                          + row_number() OVER (PARTITION BY order_id ORDER BY feed_id)) AS order_id,
       dates[1] AS order_date, dates[2] AS required_date, dates[3] AS shipped_date, freight
FROM decided WHERE outcome = 'inserted'
UNION ALL
SELECT feed_id, outcome, order_id, NULL, NULL, NULL, NULL FROM decided WHERE outcome <> 'inserted'
