WITH fields AS (
    SELECT DISTINCT record_id, coalesce(COLUMNS(* EXCLUDE (record_id, received_at)), '')
    FROM intake_records WHERE record_type = 'patient'
),
checked AS (
    SELECT *,
           [field[1] FOR field IN [
                ['first_name', first_name], ['last_name', last_name],
                ['contact_number', contact_number], ['email', email], ['allergy', allergy],
                ['cuisine_category', cuisine_category], ['date_of_birth', date_of_birth]]
            IF NOT regexp_matches(field[2], '[^\t-\r\x{85}\p{Z}]')] AS blanks
    FROM fields
)
SELECT record_id, coalesce(array_to_string(blanks, ','), '') AS missing_fields,
       CAST(len(blanks) AS INTEGER) AS warning_count,
       CAST(json_object('FirstName', first_name, 'LastName', last_name,
                        'ContactNumber', contact_number, 'Email', email, 'Allergy', allergy,
                        'FoodPreference', food_preference, 'CuisineCategory', cuisine_category,
                        'DateOfBirth', date_of_birth) AS VARCHAR) AS payload
FROM checked
