"""Schema definitions for the employee record and the tables derived from it."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """One column of the employee record.

    All staging columns are nullable; ``required`` marks a column as NOT NULL in the warehouse.
    """

    name: str
    sql_type: str = "int"
    max_length: int | None = None
    required: bool = True

    @property
    def is_text(self) -> bool:
        return self.sql_type == "string"


class StarSchema(NamedTuple):
    """The fact table together with its two dimensions."""

    fact: DataFrame
    job: DataFrame
    employee: DataFrame


# The 35 columns of an employee export, with their types and maximum string lengths.
EMPLOYEE_FIELDS = (
    Field("employee_number", "bigint"),
    Field("age"),
    Field("attrition", "string", 20),
    Field("business_travel", "string", 50),
    Field("daily_rate"),
    Field("department", "string", 50),
    Field("distance_from_home"),
    Field("education"),
    Field("education_field", "string", 50, required=False),
    Field("employee_count", required=False),
    Field("environment_satisfaction"),
    Field("gender", "string", 10),
    Field("hourly_rate"),
    Field("job_involvement"),
    Field("job_level"),
    Field("job_role", "string", 50),
    Field("job_satisfaction"),
    Field("marital_status", "string", 20),
    Field("monthly_income"),
    Field("monthly_rate"),
    Field("percent_salary_hike"),
    Field("stock_option_level"),
    Field("num_companies_worked"),
    Field("total_working_years"),
    Field("training_times_last_year"),
    Field("over18", "string", 5, required=False),
    Field("over_time", "string", 5),
    Field("performance_rating"),
    Field("relationship_satisfaction"),
    Field("standard_hours", required=False),
    Field("work_life_balance"),
    Field("years_at_company"),
    Field("years_in_current_role"),
    Field("years_since_last_promotion"),
    Field("years_with_curr_manager"),
)

EMPLOYEE_COLUMNS = tuple(field.name for field in EMPLOYEE_FIELDS)
REQUIRED_COLUMNS = tuple(field.name for field in EMPLOYEE_FIELDS if field.required)
TEXT_COLUMNS = tuple(field.name for field in EMPLOYEE_FIELDS if field.is_text)

# Column groups for the job dimension, the employee dimension and the fact table.
JOB_ATTRIBUTES = (
    "department",
    "job_role",
    "job_level",
    "business_travel",
    "over_time",
    "education_field",
)
JOB_LABELS = tuple(column for column in JOB_ATTRIBUTES if column in TEXT_COLUMNS)
EMPLOYEE_ATTRIBUTES = (
    "age",
    "gender",
    "marital_status",
    "distance_from_home",
    "education",
    "num_companies_worked",
    "total_working_years",
)
RATINGS = (
    "environment_satisfaction",
    "job_involvement",
    "job_satisfaction",
    "relationship_satisfaction",
    "work_life_balance",
)
MEASURES = (
    *RATINGS,
    "monthly_income",
    "daily_rate",
    "hourly_rate",
    "monthly_rate",
    "percent_salary_hike",
    "stock_option_level",
    "performance_rating",
    "training_times_last_year",
    "years_at_company",
    "years_in_current_role",
    "years_since_last_promotion",
    "years_with_curr_manager",
    "standard_hours",
)
FACT_VALUES = ("attrition", *MEASURES)

DIM_JOB_COLUMNS = ("job_key", *JOB_ATTRIBUTES)
DIM_EMPLOYEE_COLUMNS = ("employee_key", "employee_number", *EMPLOYEE_ATTRIBUTES)
FACT_COLUMNS = ("snapshot_id", "employee_key", "job_key", *FACT_VALUES)
CHANGE_COLUMNS = ("change_id", "effective_at", "entered_at", *EMPLOYEE_COLUMNS)

_COLUMN_TYPES = {
    **{field.name: field.sql_type for field in EMPLOYEE_FIELDS},
    "snapshot_id": "bigint",
    "employee_key": "bigint",
    "job_key": "bigint",
    "change_id": "bigint",
    "effective_at": "timestamp_ntz",
    "entered_at": "timestamp_ntz",
}


def ddl(columns: Iterable[str], **extra_types: str) -> str:
    """Return a DDL schema string for the known ``columns`` followed by ``extra_types``."""
    types = {column: _COLUMN_TYPES[column] for column in columns} | extra_types
    return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())
