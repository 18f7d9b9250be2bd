WITH fields AS (
    SELECT DISTINCT record_id, email,
           ['first_name', 'last_name', 'contact_number', 'date_of_birth', 'email', 'hospital_name',
            'hospital_street', 'hospital_city', 'hospital_pincode', 'education'] AS labels,
           [first_name, last_name, contact_number, date_of_birth, email, hospital_name,
            hospital_street, hospital_city, hospital_pincode, education] AS contents
    FROM intake_records WHERE record_type = 'dietician'
),
checked AS (
    SELECT record_id,
           [labels[n] FOR n IN range(1, 11)
            IF NOT regexp_matches(coalesce(contents[n], ''), '[^\t-\r\x{85}\p{Z}]')] AS blanks,
           (email LIKE '%@%' AND email LIKE '%.%') IS TRUE AS email_ok
    FROM fields
)
SELECT record_id, coalesce(array_to_string(blanks, ','), '') AS missing_fields, email_ok,
       if(len(blanks) = 0 AND email_ok, 201, 400) AS expected_code,
       if(expected_code = 201, 'Created', 'Bad Request') AS expected_text
FROM checked
