SELECT participant_id, ohd25_v1 AS vitamin_d_v1, ohd25_v3 AS vitamin_d_v3
FROM study_results
WHERE sign(ohd25_v1) * (ohd25_v1 - 2 * ohd25_v3) > 0
