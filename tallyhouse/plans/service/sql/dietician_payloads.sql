WITH fields AS (
    SELECT DISTINCT record_id, coalesce(COLUMNS(* EXCLUDE (record_id, received_at)), '')
    FROM intake_records WHERE record_type = 'dietician'
)
SELECT record_id, form, first_name || ending AS sent_first_name,
       last_name || ending AS sent_last_name,
       CAST(json_object('Firstname', sent_first_name, 'Lastname', sent_last_name,
                        'ContactNumber', contact_number, 'DateOfBirth', date_of_birth,
                        'Email', email, 'HospitalName', hospital_name,
                        'HospitalStreet', hospital_street, 'HospitalCity', hospital_city,
                        'HospitalPincode', hospital_pincode, 'Education', education) AS VARCHAR)
           AS payload
FROM (SELECT *, unnest(['create', 'update']) AS form, unnest(['', 'Update']) AS ending FROM fields)
