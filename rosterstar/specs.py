"""Schemas, the star description and the CSV option set shared by every job.

The personnel star is one configuration of generic operators: a fact table of
officer records whose integer codes point into eight two-column lookups.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Officer snapshot as it arrives from the source database.
OFFICERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("date_of_appointment", T.DateType()),
        T.StructField("job_status", T.StringType()),
        T.StructField("wef_date", T.DateType()),
        T.StructField("qual_id", T.IntegerType()),
        T.StructField("dom_id", T.IntegerType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("cadre_id", T.IntegerType()),
        T.StructField("post_id", T.IntegerType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("loc_id", T.IntegerType()),
        T.StructField("level_id", T.IntegerType()),
    ]
)
OFFICER_COLUMNS = [f.name for f in OFFICERS_SCHEMA.fields]
OFFICER_ATTRIBUTES = OFFICER_COLUMNS[:7]


@dataclass(frozen=True)
class Dimension:
    """A lookup table: an integer key column and a text label column."""

    table: str
    key: str
    label: str


# The eight lookups in join order; this order also fixes the output column order.
STAR_DIMENSIONS = (
    Dimension("qual_info", "qual_id", "qual_type"),
    Dimension("source_info", "source_id", "source"),
    Dimension("post_info", "post_id", "post_type"),
    Dimension("dept_info", "dept_id", "dept_type"),
    Dimension("domicile_info", "dom_id", "domicile"),
    Dimension("cadre_info", "cadre_id", "cadre"),
    Dimension("location_info", "loc_id", "location"),
    Dimension("pay_level_info", "level_id", "pay_level"),
)
CODE_COLUMNS = [d.key for d in STAR_DIMENSIONS]
LABEL_COLUMNS = [d.label for d in STAR_DIMENSIONS]
SOURCE_TABLES = ["officers"] + [d.table for d in STAR_DIMENSIONS]


def lookup_schema(dim: Dimension) -> T.StructType:
    return T.StructType([T.StructField(dim.key, T.LongType()), T.StructField(dim.label, T.StringType())])


TABLE_SCHEMAS = {"officers": OFFICERS_SCHEMA, **{d.table: lookup_schema(d) for d in STAR_DIMENSIONS}}

# Denormalised ("wide") rows: officer attributes, then labels in join order.
WIDE_SCHEMA = T.StructType(
    [OFFICERS_SCHEMA[c] for c in OFFICER_ATTRIBUTES] + [T.StructField(c, T.StringType()) for c in LABEL_COLUMNS]
)
WIDE_COLUMNS = [f.name for f in WIDE_SCHEMA.fields]

# Columns the published table declares REQUIRED; the other seven are NULLABLE.
REQUIRED_COLUMNS = ["id", "name", "gender", "date_of_birth", "date_of_appointment", "job_status", "source", "pay_level"]

# CSV options that round-trip values exactly: doubled-quote escaping, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class TableSpec:
    """A published table: typed schema, year partitioning and clustering.

    ``location`` is the root under which the table keeps its data snapshots.
    """

    database: str
    name: str
    schema: T.StructType
    location: str
    date_column: str = "date_of_appointment"
    partition_column: str = "appointment_year"
    cluster_columns: tuple[str, ...] = ("pay_level", "cadre")
    required: tuple[str, ...] = field(default_factory=lambda: tuple(REQUIRED_COLUMNS))

    @property
    def qualified_name(self) -> str:
        return f"`{self.database}`.`{self.name}`"


def officers_table_spec(location: str, database: str = "warehouse", name: str = "officers") -> TableSpec:
    """The published officers table: the wide schema with ``id`` as BIGINT."""
    return TableSpec(database=database, name=name, schema=WIDE_SCHEMA, location=location)
