SELECT * REPLACE (
    left(email, 1) || '***@***.***' AS email, '***-***-' || right(phone, 4) AS phone, make_date(year(dob), 1, 1) AS dob)
FROM dim_patient
