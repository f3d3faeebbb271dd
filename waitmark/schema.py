"""The star schema: five tables with their types, defaults and constraints.

Readers, loaders, checks and table definitions are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IntegerKind:
    """A signed integer. 16-bit integers are stored as `int`, and their range is enforced at load time."""

    bits: int

    @property
    def sql_type(self) -> str:
        return {16: "smallint", 32: "int", 64: "bigint"}[self.bits]

    @property
    def stored_type(self) -> str:
        return "bigint" if self.bits == 64 else "int"


@dataclass(frozen=True)
class DecimalKind:
    """An exact decimal number."""

    precision: int
    scale: int

    @property
    def stored_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class StringKind:
    """A string of at most `length` code points."""

    length: int
    stored_type = "string"


@dataclass(frozen=True)
class BooleanKind:
    """A boolean."""

    stored_type = "boolean"


Kind = IntegerKind | DecimalKind | StringKind | BooleanKind


@dataclass(frozen=True)
class Field:
    """A column definition, optionally constrained to `allowed` values or a range. Null passes either check."""

    name: str
    kind: Kind
    comment: str
    required: bool = True
    default: bool | str | None = None
    allowed: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None

    @property
    def check(self) -> str | None:
        """The check constraint as a standard SQL condition, for use in databases and reports."""
        if self.allowed:
            return f"{self.name} IN {self.allowed}"
        if self.maximum is not None:
            return f"{self.name} BETWEEN {self.minimum} AND {self.maximum}"
        return None if self.minimum is None else f"{self.name} >= {self.minimum}"


@dataclass(frozen=True)
class Table:
    """A table definition. Each of its `parents` is referenced by a foreign key named after that parent's id column.

    `divided_by` is the partition column of the table's clustered copy.
    """

    name: str
    landing_name: str
    comment: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    divided_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        """The primary key column. Only valid for a single-column primary key."""
        (column,) = self.primary_key
        return column

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """All unique keys, starting with the primary key."""
        return [self.primary_key, *((column,) for column in self.unique)]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.kind.stored_type}" for field in self.fields
        )


SMALL = IntegerKind(16)
INT = IntegerKind(32)
BIG = IntegerKind(64)

PERIODS = Table(
    name="dim_periods",
    landing_name="raw_periods",
    comment="One row per fiscal year",
    fields=(
        Field(
            "period_id",
            BIG,
            "Period identifier; it says nothing about the order of years",
        ),
        Field("fiscal_year", SMALL, "Calendar year in which the fiscal year starts"),
        Field("fiscal_year_label", StringKind(10), "Display label, such as 2019-20"),
        Field("is_covid_period", BooleanKind(), "A pandemic year", default=False),
        Field("is_post_covid", BooleanKind(), "A recovery year", default=False),
    ),
    primary_key=("period_id",),
    unique=("fiscal_year",),
)

PROCEDURES = Table(
    name="dim_procedures",
    landing_name="raw_procedures",
    comment="One row per procedure, with its wait targets",
    fields=(
        Field("procedure_id", BIG, "Procedure identifier"),
        Field("code", StringKind(20), "Short code"),
        Field("name", StringKind(80), "Display name, which procedures may share"),
        Field("category", StringKind(40), "Clinical category"),
        Field("benchmark_50_days", SMALL, "Target for the median wait"),
        Field("benchmark_90_days", SMALL, "Target for the 90th-percentile wait"),
        Field(
            "complexity",
            StringKind(10),
            "Clinical complexity",
            allowed=("low", "high", "urgent"),
        ),
        Field(
            "requires_specialist",
            BooleanKind(),
            "Only a specialist performs it",
            default=True,
        ),
    ),
    primary_key=("procedure_id",),
    unique=("code",),
)

HOSPITALS = Table(
    name="dim_hospitals",
    landing_name="raw_hospitals",
    comment="One row per hospital",
    fields=(
        Field("hospital_id", BIG, "Hospital identifier"),
        Field("hospital_name", StringKind(120), "Name, which hospitals may share"),
        Field("province_code", StringKind(2), "Province abbreviation"),
        Field(
            "province_name", StringKind(40), "Province name as the hospital spells it"
        ),
        Field("health_region", StringKind(60), "Health region"),
        Field("city", StringKind(60), "City"),
        Field(
            "hospital_type",
            StringKind(20),
            "Kind of hospital",
            allowed=("Teaching", "Community", "Rural", "Specialty"),
        ),
        Field(
            "urban_rural",
            StringKind(10),
            "Setting, whatever the type",
            allowed=("Urban", "Rural"),
        ),
        Field("bed_count", SMALL, "Number of beds", minimum=1),
        Field("established_year", SMALL, "Year of founding", required=False),
    ),
    primary_key=("hospital_id",),
    divided_by="province_code",
)

WAITS = Table(
    name="fact_wait_times",
    landing_name="raw_wait_times",
    comment="Yearly wait figures of a hospital for a procedure",
    fields=(
        Field("record_id", BIG, "Record identifier"),
        Field("hospital_id", BIG, "Reporting hospital"),
        Field("procedure_id", BIG, "Procedure reported on"),
        Field("period_id", BIG, "Fiscal year reported on"),
        Field("patient_count", INT, "Patients treated", minimum=0),
        Field(
            "p50_wait_days",
            DecimalKind(7, 1),
            "Days within which half were treated",
            required=False,
        ),
        Field(
            "p90_wait_days",
            DecimalKind(7, 1),
            "Days within which nine in ten were treated",
            required=False,
        ),
        Field(
            "pct_within_benchmark",
            DecimalKind(5, 1),
            "Compliance: the share treated within the target, from 0 to 100",
            required=False,
            minimum=0,
            maximum=100,
        ),
        Field(
            "data_completeness",
            StringKind(10),
            "How complete the report is",
            required=False,
            default="Complete",
        ),
    ),
    primary_key=("record_id",),
    parents=(HOSPITALS, PROCEDURES, PERIODS),
    divided_by="period_id",
)

FINANCIALS = Table(
    name="fact_financials",
    landing_name="raw_financials",
    comment="Yearly money and staff of a hospital",
    fields=(
        Field("hospital_id", BIG, "Reporting hospital"),
        Field("period_id", BIG, "Fiscal year reported on"),
        Field("fiscal_year", SMALL, "Year as the hospital stated it"),
        Field("total_budget_cad", BIG, "Budget in whole dollars", required=False),
        Field("actual_spend_cad", BIG, "Spending in whole dollars", required=False),
        Field("nursing_fte", SMALL, "Nurses, in full-time equivalents", required=False),
        Field(
            "physician_fte",
            SMALL,
            "Physicians, in full-time equivalents",
            required=False,
        ),
        Field(
            "admin_fte",
            SMALL,
            "Administrative staff, in full-time equivalents",
            required=False,
        ),
        Field("or_rooms", SMALL, "Operating rooms", required=False),
    ),
    primary_key=("hospital_id", "period_id"),
    parents=(HOSPITALS, PERIODS),
    divided_by="period_id",
)

DIMENSIONS = (PERIODS, PROCEDURES, HOSPITALS)
FACTS = (WAITS, FINANCIALS)

# In load order: every table comes after the tables it references.
TABLES = (*DIMENSIONS, *FACTS)

# Dimensions that do not grow with the fact tables.
LOOKUP_TABLES = (PERIODS, PROCEDURES)
