"""Table grants, row-level security and column masking, applied at read time without changing stored data.

The role is resolved when the query plan is built, so a read only incurs the cost of the applicable rule.
These policies control what a service returns; direct file access must be restricted at the storage layer.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.masks import mask_birth_date, mask_email, mask_phone
from wardhouse.operators.joins import filter_by_keys
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import SOURCE_TABLES

# Role names are matched exactly. Doctors have the DEVELOPER role and use their doctor ID as their username.
ADMIN_ROLES = ("ACCOUNTADMIN", "ADMIN")
DOCTOR_ROLE = "DEVELOPER"
ANALYST_ROLE = "ANALYST"

ROLES = (*ADMIN_ROLES, DOCTOR_ROLE, ANALYST_ROLE)
ALL_ROWS_ROLES = (*ADMIN_ROLES, ANALYST_ROLE)

Masks = Mapping[str, Callable[[str], Column]]

PATIENT_MASKS: Masks = {
    "email": mask_email,
    "phone": mask_phone,
    "dob": mask_birth_date,
}

# The tables that each policy type applies to.
ROW_POLICY_TABLES = ("fact_visits",)
MASKED_TABLES: Mapping[str, Masks] = {"dim_patient": PATIENT_MASKS}


@dataclass(frozen=True)
class Principal:
    """The identity used for a read: a role, plus a username if the role is limited to assigned patients."""

    role: str
    user: str | None = None

    @property
    def is_admin(self) -> bool:
        return self.role in ADMIN_ROLES


def apply_row_policy(
    rows: DataFrame, principal: Principal, access: DataFrame
) -> DataFrame:
    """Return all rows for administrators and analysts, assigned patients' rows for doctors, and none otherwise."""
    if principal.role in ALL_ROWS_ROLES:
        return rows
    if principal.role != DOCTOR_ROLE:
        return rows.filter(F.lit(False))
    return filter_by_keys(
        rows,
        access.filter(F.col("doctor_id") == F.lit(principal.user)).select("patient_id"),
    )


def get_masked_columns(principal: Principal, masks: Masks) -> dict[str, Column]:
    """Return the principal's masking expressions by column name, or an empty dict for administrators."""
    return (
        {} if principal.is_admin else {name: mask(name) for name, mask in masks.items()}
    )


def apply_masks(rows: DataFrame, principal: Principal, masks: Masks) -> DataFrame:
    """Apply the column masks unless the principal is an administrator."""
    return rows.withColumns(get_masked_columns(principal, masks))


def get_granted_tables(warehouse: Warehouse, principal: Principal) -> list[str]:
    """List the readable tables: the star schema for known roles, and only policy-protected tables for other roles.

    Layers upstream of the star schema are unmasked, so only administrators may read them.
    """
    if principal.is_admin:
        return [*SOURCE_TABLES, *warehouse.models]
    return (
        warehouse.model_names("marts")
        if principal.role in ROLES
        else [*ROW_POLICY_TABLES, *MASKED_TABLES]
    )


def read_governed(warehouse: Warehouse, table: str, principal: Principal) -> DataFrame:
    """Read a table as the principal, enforcing grants, the row policy and column masks."""
    if table not in get_granted_tables(warehouse, principal):
        raise PermissionError(f"role {principal.role} may not read {table}")
    if table in ROW_POLICY_TABLES and principal.role not in ALL_ROWS_ROLES:
        policy = partial(
            apply_row_policy,
            principal=principal,
            access=warehouse["doctor_patient_access"],
        )
        rows = warehouse.of_patients(table, policy)
    else:
        rows = warehouse[table]
    return apply_masks(rows, principal, MASKED_TABLES.get(table, {}))
