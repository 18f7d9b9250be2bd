SELECT customer_id,
       row_number() OVER (ORDER BY company_name NULLS LAST, customer_id) AS list_position,
       company_name,
       if(contact_name IS NULL, NULL, split_part(contact_name, ' ', 1)) AS contact_first,
       if(contact_name IS NULL, NULL, split_part(contact_name, ' ', 2)) AS contact_second,
       contact_title
FROM trade_customers
