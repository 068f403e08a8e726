WITH assigned AS (
    SELECT DISTINCT doctor_id, patient_id, true AS is_assigned FROM doctor_patient_access
), booked AS (
    SELECT DISTINCT doctor_id, patient_id, true AS is_booked FROM stg_appointments
)
SELECT doctor_id, count(is_assigned) AS assigned_patients, count(is_booked) AS booked_patients,
       count(*) FILTER (is_booked IS NULL) AS assigned_without_visit,
       count(*) FILTER (is_assigned IS NULL) AS booked_without_access
FROM assigned
FULL JOIN booked USING (doctor_id, patient_id)
WHERE doctor_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY doctor_id
