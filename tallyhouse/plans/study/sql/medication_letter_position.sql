SELECT medication,
       CAST(length(regexp_extract(medication, '^[^nN]*[nN]')) AS INTEGER) AS n_position
FROM (SELECT DISTINCT if(insulin_metformin <> '', insulin_metformin, 'Unknown') AS medication
      FROM study_results)
