SELECT participant_id, edd_v1, if(isodow(edd_v1) = 6, 'saturday ', 'sunday   ') AS day_name
FROM study_results
WHERE isodow(edd_v1) > 5
