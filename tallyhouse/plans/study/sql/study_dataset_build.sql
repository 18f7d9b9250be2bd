WITH distinct_values AS (
    SELECT participant_id, count(*) AS result_rows,
           list_distinct(list(COLUMNS(* EXCLUDE (participant_id))))
    FROM study_results GROUP BY participant_id
)
SELECT study_enrolment.*,
       if(len(diagnosed_gdm) = 1, diagnosed_gdm[1], NULL) AS diagnosed_gdm,
       if(len(insulin_metformin) = 1, insulin_metformin[1], NULL) AS insulin_metformin,
       if(len(ogtt_high_10) = 1, ogtt_high_10[1], NULL) AS ogtt_high_10,
       if(len(hba1c_v3) = 1, hba1c_v3[1], NULL) AS hba1c_v3,
       if(len(hb_change_percent) = 1, hb_change_percent[1], NULL) AS hb_change_percent,
       if(len(ohd25_v1) = 1, ohd25_v1[1], NULL) AS ohd25_v1,
       if(len(ohd25_v3) = 1, ohd25_v3[1], NULL) AS ohd25_v3,
       if(len(edd_v1) = 1, edd_v1[1], NULL) AS edd_v1,
       if(len(edd_consistent_with_lmp) = 1, edd_consistent_with_lmp[1], NULL)
           AS edd_consistent_with_lmp,
       if(len(still_birth) = 1, still_birth[1], NULL) AS still_birth,
       if(len(pre_eclampsia) = 1, pre_eclampsia[1], NULL) AS pre_eclampsia,
       if(len(birth_weight) = 1, birth_weight[1], NULL) AS birth_weight,
       if(len(apgar_1_min) = 1, apgar_1_min[1], NULL) AS apgar_1_min,
       if(len(birth_injury_fracture) = 1, birth_injury_fracture[1], NULL)
           AS birth_injury_fracture,
       if(len(sample_data) = 1, sample_data[1], NULL) AS sample_data,
       coalesce(result_rows, 0) AS result_rows,
       concat_ws(',',
           if(len(v.diagnosed_gdm) > 1, 'diagnosed_gdm', NULL),
           if(len(v.insulin_metformin) > 1, 'insulin_metformin', NULL),
           if(len(v.ogtt_high_10) > 1, 'ogtt_high_10', NULL),
           if(len(v.hba1c_v3) > 1, 'hba1c_v3', NULL),
           if(len(v.hb_change_percent) > 1, 'hb_change_percent', NULL),
           if(len(v.ohd25_v1) > 1, 'ohd25_v1', NULL),
           if(len(v.ohd25_v3) > 1, 'ohd25_v3', NULL),
           if(len(v.edd_v1) > 1, 'edd_v1', NULL),
           if(len(v.edd_consistent_with_lmp) > 1, 'edd_consistent_with_lmp', NULL),
           if(len(v.still_birth) > 1, 'still_birth', NULL),
           if(len(v.pre_eclampsia) > 1, 'pre_eclampsia', NULL),
           if(len(v.birth_weight) > 1, 'birth_weight', NULL),
           if(len(v.apgar_1_min) > 1, 'apgar_1_min', NULL),
           if(len(v.birth_injury_fracture) > 1, 'birth_injury_fracture', NULL),
           if(len(v.sample_data) > 1, 'sample_data', NULL)) AS conflicts
FROM study_enrolment LEFT JOIN distinct_values v USING (participant_id)
