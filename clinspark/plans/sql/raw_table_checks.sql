-- Validation report of the raw tables: failing rows per (table, check).
SELECT 'admissions' AS "table", 'no_patient' AS "check",
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = a.subject_id)) AS "rows" FROM admissions a
UNION ALL SELECT 'admissions', 'null_dischtime', count(*) FILTER (WHERE dischtime IS NULL) FROM admissions
UNION ALL SELECT 'admissions', 'dischtime_before_admittime', count(*) FILTER (WHERE dischtime < admittime) FROM admissions
UNION ALL SELECT 'chartevents', 'no_stay',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM icustays s WHERE s.stay_id = c.stay_id)) FROM chartevents c
UNION ALL SELECT 'chartevents', 'unmapped_item',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM item_dictionary d WHERE d.itemid = c.itemid)) FROM chartevents c
UNION ALL SELECT 'chartevents', 'null_value', count(*) FILTER (WHERE value IS NULL) FROM chartevents
UNION ALL SELECT 'discharge', 'no_admission',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = x.subject_id AND a.hadm_id = x.hadm_id)) FROM discharge x
UNION ALL SELECT 'discharge', 'null_text', count(*) FILTER (WHERE text IS NULL) FROM discharge
UNION ALL SELECT 'diagnoses_icd', 'no_admission',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = x.subject_id AND a.hadm_id = x.hadm_id)) FROM diagnoses_icd x
UNION ALL SELECT 'procedures_icd', 'no_admission',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = x.subject_id AND a.hadm_id = x.hadm_id)) FROM procedures_icd x
UNION ALL SELECT 'prescriptions', 'no_admission',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = x.subject_id AND a.hadm_id = x.hadm_id)) FROM prescriptions x
UNION ALL SELECT 'noteevents', 'null_hadm_id', count(*) FILTER (WHERE hadm_id IS NULL) FROM noteevents
UNION ALL SELECT 'noteevents', 'error_flagged', count(*) FILTER (WHERE iserror IS NOT NULL) FROM noteevents
UNION ALL SELECT 'noteevents', 'no_admission',
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions_iii a WHERE a.subject_id = x.subject_id AND a.hadm_id = x.hadm_id)) FROM noteevents x
UNION ALL SELECT 'admissions_iii', 'repeated_admission',
       (SELECT count(*) FROM admissions_iii) - (SELECT count(*) FROM (SELECT DISTINCT subject_id, hadm_id FROM admissions_iii))
UNION ALL SELECT 'patients_iii', 'repeated_patient',
       (SELECT count(*) FROM patients_iii) - (SELECT count(*) FROM (SELECT DISTINCT row_id, subject_id FROM patients_iii))
