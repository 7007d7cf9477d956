"""Definitions of the five hospital feeds: fields, defaults, error rules and merge modes.

Ingestion, cleaning and monitoring are all driven by `Feed`. To change how a feed is processed,
derive a variant and add it to `Settings.feeds` in place of the original.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from wardhouse.functions.clock import to_utc_date
from wardhouse.functions.parsing import MAX_PRECISION, parse_date, parse_number
from wardhouse.schema import Table

# Coded values used in report conditions. String comparisons are always exact.
UNKNOWN = "UNKNOWN"
COMPLETED = "COMPLETED"
NO_SHOW = "NO_SHOW"
INPATIENT = "INPATIENT"
CHRONIC = "YES"
SEVERE = "HIGH"


@dataclass(frozen=True)
class TextField:
    """A string field that is loaded unchanged. Nulls are replaced with `default`."""

    name: str
    default: str | None = None
    sql_type = "string"

    def parsed(self) -> Column:
        return col(self.name)


@dataclass(frozen=True)
class NumberField:
    """A numeric field rounded to `scale` decimals. Null or unparseable values default to 0."""

    name: str
    precision: int = MAX_PRECISION
    scale: int = 0
    stored_as: str | None = None

    @property
    def sql_type(self) -> str:
        return self.stored_as or f"decimal({self.precision},{self.scale})"

    def parsed(self) -> Column:
        return parse_number(self.name, self.precision, self.scale)

    def cleaned(self) -> Column:
        return coalesce(self.parsed(), lit(0)).cast(self.sql_type)


@dataclass(frozen=True)
class DateField:
    """A date field. Null or unparseable values default to the row's UTC load date."""

    name: str
    other_formats: tuple[str, ...] = ()
    sql_type = "date"

    def parsed(self) -> Column:
        return parse_date(self.name, self.other_formats)

    def cleaned(self) -> Column:
        return coalesce(self.parsed(), to_utc_date("load_ts"))


Field = TextField | NumberField | DateField


@dataclass(frozen=True)
class ErrorRule:
    """A data quality rule that logs raw rows where any `checked` field is null or unparseable.

    `payload` maps each key of the logged object to the raw field that supplies its value.
    """

    error_type: str
    checked: tuple[str, ...]
    payload: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Feed:
    """A CSV source and the rules for loading it into a validated table.

    Attributes:
        name: the feed's subfolder in the landing folder.
        table_name: the validated table's name, as it appears in the logs.
        fields: the business fields in file order. The first is the merge key.
        required: the field that must be non-null, or the row is dropped.
        updated: the fields overwritten on upsert. If empty, the merge is insert-only.
        error_rules: the rules for logging errors. Logging never prevents a row from loading.
        discarded: trailing fields present in the files but excluded from the raw table.
    """

    name: str
    table_name: str
    fields: tuple[Field, ...]
    required: str
    updated: tuple[str, ...] = ()
    error_rules: tuple[ErrorRule, ...] = ()
    discarded: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def typed_fields(self) -> list[NumberField | DateField]:
        return [field for field in self.fields if not isinstance(field, TextField)]

    @property
    def text_defaults(self) -> dict[str, str]:
        text_fields = [field for field in self.fields if isinstance(field, TextField)]
        return {
            field.name: field.default
            for field in text_fields
            if field.default is not None
        }

    @property
    def never_updated(self) -> list[str]:
        return [name for name in self.attributes if name not in self.updated]

    @property
    def file_width(self) -> int:
        return len(self.fields) + len(self.discarded)

    @property
    def raw_table(self) -> Table:
        raw_types = dict.fromkeys(self.columns, "string")
        return Table(
            "raw",
            self.name,
            {**raw_types, "load_ts": "timestamp", "source_file": "string"},
        )

    @property
    def validated_table(self) -> Table:
        sql_types = {field.name: field.sql_type for field in self.fields}
        columns = {**sql_types, "load_ts": "timestamp"}
        bucket_key = self.key if self.updated else None
        return Table("validated", self.table_name.lower(), columns, bucket_key)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def with_field(self, field: Field) -> "Feed":
        """Return a copy of this feed with `field` replacing the field of the same name."""
        old_field = self.field(field.name)
        return replace(
            self, fields=tuple(field if f is old_field else f for f in self.fields)
        )

    def in_update_mode(self) -> "Feed":
        """Return a copy of this feed that overwrites all non-key fields on upsert."""
        return replace(self, updated=tuple(self.attributes))


# File layouts, defaults and error codes of the five feeds.
PATIENTS = Feed(
    name="patients",
    table_name="PATIENTS",
    fields=(
        TextField("patient_id"),
        TextField("name", default=UNKNOWN),
        TextField("gender"),
        NumberField("age"),
        TextField("city", default=UNKNOWN),
    ),
    required="patient_id",
    updated=("name", "age", "city"),
    error_rules=(
        ErrorRule(
            "INVALID_DATA",
            checked=("patient_id", "age"),
            payload=(("age", "age"), ("patient_id", "patient_id")),
        ),
    ),
)

DOCTORS = Feed(
    name="doctors",
    table_name="DOCTORS",
    fields=(
        TextField("doctor_id"),
        TextField("doctor_name", default=UNKNOWN),
        TextField("specialization", default="GENERAL"),
    ),
    required="doctor_id",
)

APPOINTMENTS = Feed(
    name="appointments",
    table_name="APPOINTMENTS",
    fields=(
        TextField("appointment_id"),
        TextField("patient_id"),
        TextField("doctor_id"),
        DateField("appointment_date"),
        TextField("status", default=UNKNOWN),
        TextField("visit_type", default="OUTPATIENT"),
    ),
    required="appointment_id",
    error_rules=(
        ErrorRule(
            "INVALID_DATE",
            checked=("appointment_date",),
            payload=(
                ("appointment_id", "appointment_id"),
                ("date", "appointment_date"),
            ),
        ),
    ),
)

BILLING = Feed(
    name="billing",
    table_name="BILLING",
    fields=(
        TextField("billing_id"),
        TextField("patient_id"),
        DateField("billing_date"),
        NumberField("amount", stored_as="double"),
    ),
    required="billing_id",
    error_rules=(
        ErrorRule(
            "INVALID_AMOUNT",
            checked=("amount",),
            payload=(("amount", "amount"), ("billing_id", "billing_id")),
        ),
    ),
    discarded=("payment_method",),
)

MEDICAL = Feed(
    name="medical",
    table_name="MEDICAL_RECORDS",
    fields=(
        TextField("record_id"),
        TextField("patient_id"),
        TextField("disease", default=UNKNOWN),
        TextField("severity", default="LOW"),
        TextField("chronic_flag", default="NO"),
    ),
    required="patient_id",
)

FEEDS = (PATIENTS, DOCTORS, APPOINTMENTS, BILLING, MEDICAL)
