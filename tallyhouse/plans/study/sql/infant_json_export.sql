WITH spelled AS (
    SELECT participant_id,
           coalesce(CAST(birth_weight AS VARCHAR), 'null') AS weight,
           coalesce(CAST(apgar_1_min AS VARCHAR), 'null') AS apgar,
           coalesce(CAST(birth_injury_fracture AS VARCHAR), 'null') AS fracture,
           if(json_valid(sample_data), sample_data, 'null') AS notes
    FROM study_results
)
SELECT participant_id,
       printf('{"weight":%s,"apgar_1_min":%s,"apgar_3_min":%s,"fracture":%s}',
              weight, apgar, apgar, fracture) AS summary_json,
       printf('{"participant_id":%d,"birth_weight":%s,"apgar_1_min":%s,'
              || '"birth_injury_fracture":%s,"sample_data":%s}',
              participant_id, weight, apgar, fracture, notes) AS row_json
FROM spelled
