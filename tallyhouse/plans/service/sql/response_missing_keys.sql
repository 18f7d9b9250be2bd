SELECT DISTINCT call_id, missing_key, request_name
FROM (
    SELECT call_id, request_name, TRY_CAST(body AS JSON) AS doc,
           unnest(if(request_name = 'create_dietician', ['id'], [
               'patientId', 'FirstName', 'LastName', 'ContactNumber', 'Email', 'Allergy',
               'FoodPreference', 'CuisineCategory', 'DateOfBirth', 'DieticianId', 'FileMorbidity',
               'FileMorbidityCondition'])) AS missing_key
    FROM api_calls WHERE status = 201 AND request_name IN ('create_dietician', 'create_patient')
)
WHERE list_contains(json_keys(doc), missing_key) IS NOT TRUE
