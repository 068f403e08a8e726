"""Data test suites for the landing tables and the star schema."""

from wardhouse.quality.data_tests import accepted_values, not_null, primary_key

# Accepted statuses from the source systems, and visit types as normalized by staging.
VISIT_STATUSES = ("Completed", "Cancelled", "No-Show", "Pending")
PAYMENT_STATUSES = ("Paid", "Pending", "Overdue", "Waived")
VISIT_TYPES = ("Opd", "Ipd", "Emergency", "Telehealth")

SOURCE_TESTS = (
    *primary_key("patients", "patient_id"),
    *primary_key("doctors", "doctor_id"),
    *primary_key("departments", "department_id"),
    *primary_key("appointments", "visit_id"),
    *not_null("appointments", "patient_id", "doctor_id"),
    *accepted_values("appointments", "status", VISIT_STATUSES),
    *primary_key("lab_results", "lab_id"),
    *accepted_values("lab_results", "is_abnormal", ("Y", "N")),
    *primary_key("billing", "billing_id"),
    *accepted_values("billing", "payment_status", PAYMENT_STATUSES),
)

MART_TESTS = (
    *primary_key("dim_patient", "patient_key"),
    *not_null("dim_patient", "patient_id", "age"),
    *accepted_values("dim_patient", "gender", ("M", "F", "O", "U")),
    *primary_key("dim_doctor", "doctor_key"),
    *not_null("dim_doctor", "doctor_id"),
    *primary_key("dim_department", "department_key"),
    *primary_key("dim_date", "date_key"),
    *not_null("dim_date", "year"),
    *primary_key("fact_visits", "visit_key"),
    *not_null("fact_visits", "visit_id", "patient_key", "doctor_key", "date_key"),
    *accepted_values("fact_visits", "visit_type", VISIT_TYPES),
    *primary_key("fact_billing", "billing_key"),
    *not_null("fact_billing", "visit_key", "total_amount"),
    *primary_key("fact_lab_results", "lab_key"),
    *not_null("fact_lab_results", "visit_key"),
    *accepted_values("fact_lab_results", "is_abnormal_flag", (0, 1)),
)
