SELECT * REPLACE (
    if(experience_years >= 0, experience_years, NULL) AS experience_years,
    if(consultation_fee > 0, consultation_fee, NULL) AS consultation_fee)
FROM typed_doctors
