FROM fact_visits WHERE patient_id IN (SELECT patient_id FROM doctor_patient_access WHERE doctor_id = 'D0000001')
