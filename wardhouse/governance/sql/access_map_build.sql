SELECT DISTINCT doctor_id, patient_id FROM fact_visits
