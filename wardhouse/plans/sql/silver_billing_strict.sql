SELECT * REPLACE (
    if(total_amount > 0, total_amount, NULL) AS total_amount,
    if(insurance_covered >= 0, insurance_covered, NULL) AS insurance_covered,
    if(patient_due >= 0, patient_due, NULL) AS patient_due,
    upper(collection_risk) AS collection_risk)
FROM typed_billing
