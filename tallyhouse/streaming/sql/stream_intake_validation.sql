WITH records AS (
    SELECT DISTINCT record_id, CAST(received_at AS DATE) AS received_day,
           list_bool_and([regexp_matches(coalesce(field, ''), '[^\t-\r\x{85}\p{Z}]') FOR field IN [
               first_name, last_name, contact_number, date_of_birth, email, hospital_name,
               hospital_street, hospital_city, hospital_pincode, education]]) AS complete,
           email LIKE '%@%' AND email LIKE '%.%' AS email_ok
    FROM intake_records WHERE record_type = 'dietician'
)
SELECT received_day, count(*) AS record_count,
       count(*) FILTER (complete AND email_ok) AS accepted,
       count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND NOT email_ok) AS bad_email
FROM records
GROUP BY ALL
