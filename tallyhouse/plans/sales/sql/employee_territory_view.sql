SELECT employee_id, first_name || ' ' || last_name AS employee_full_name, title,
       territory.territory_id, territory.name AS territory_description,
       area.name AS region_description
FROM (SELECT *, unnest(territory_ids) AS assigned FROM employees)
JOIN lookups territory ON territory.kind = 'territory' AND territory.territory_id = assigned
JOIN lookups area ON area.kind = 'region' AND area.lookup_id = territory.region_id
