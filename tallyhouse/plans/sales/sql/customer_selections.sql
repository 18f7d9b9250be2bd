SELECT 'germany' AS selection, * FROM trade_customers WHERE country = 'Germany'
UNION ALL
SELECT 'france_or_spain', * FROM trade_customers WHERE country IN ('France', 'Spain')
UNION ALL
SELECT 'owner_or_representative', * FROM trade_customers
WHERE contact_title IN ('Owner', 'Sales Representative')
UNION ALL
SELECT 'name_starts_with_a', * FROM trade_customers WHERE starts_with(company_name, 'A')
