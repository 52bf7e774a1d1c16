"""Source registry, warehouse table schemas and schema conformance.

The registry is configuration: one row per source with its ordered list of
attribute columns.  It is read once on the driver to build plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_END = "9999-12-31"
DAILY = "daily"
MONTHLY = "monthly"
DAILY_TARGET = "client_daily_attrs_scd2"
MONTHLY_TARGET = "client_monthly_attrs_scd1"
TARGET_BY_FREQUENCY = {DAILY: DAILY_TARGET, MONTHLY: MONTHLY_TARGET}

# Audit and period columns every wide source carries besides its attributes.
ID_COL = "id"
AUDIT_COLS = ("row_update_dtime", "loading_id", "row_hash_val")
MONTHLY_PERIOD_COLS = ("report_dt",)
DAILY_PERIOD_COLS = ("row_actual_from", "row_actual_to")


class RegistryError(ValueError):
    """The source registry cannot drive a load."""


@dataclass(frozen=True)
class SourceSpec:
    source_id: int
    source_name: str
    source_description: str | None
    update_frequency: str
    target_table: str
    attribute_columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def is_monthly(self) -> bool:
        return self.update_frequency == MONTHLY

    @property
    def is_daily(self) -> bool:
        return self.update_frequency == DAILY

    @property
    def period_cols(self) -> tuple[str, ...]:
        return MONTHLY_PERIOD_COLS if self.is_monthly else DAILY_PERIOD_COLS

    @property
    def slice_col(self) -> str:
        """Column whose values name the slices (directories) of the source."""
        return "report_dt" if self.is_monthly else "row_actual_to"


@dataclass(frozen=True)
class Registry:
    sources: tuple[SourceSpec, ...]

    @staticmethod
    def from_frame(df: DataFrame) -> "Registry":
        rows = df.select(
            "source_id", "source_name", "source_description", "update_frequency",
            "target_table", "attribute_columns",
        ).collect()
        specs = [
            SourceSpec(
                int(r.source_id), r.source_name, r.source_description,
                r.update_frequency, r.target_table,
                tuple(r.attribute_columns or ()),
            )
            for r in rows
        ]
        return Registry(tuple(sorted(specs, key=lambda s: s.source_id)))

    def source(self, name_or_id: str | int) -> SourceSpec:
        for s in self.sources:
            if s.source_name == name_or_id or s.source_id == name_or_id:
                return s
        raise KeyError(name_or_id)

    @property
    def monthly(self) -> tuple[SourceSpec, ...]:
        return tuple(s for s in self.sources if s.is_monthly)

    @property
    def daily(self) -> tuple[SourceSpec, ...]:
        return tuple(s for s in self.sources if s.is_daily)

    def attribute_ids(self) -> dict[str, int]:
        """Attribute name -> 1-based position over sources by id, then list order."""
        ids: dict[str, int] = {}
        n = 0
        for s in self.sources:
            for c in s.attribute_columns:
                n += 1
                ids.setdefault(c, n)
        return ids

    def attribute_rows(self) -> list[tuple[int, str, SourceSpec]]:
        out, n = [], 0
        for s in self.sources:
            for c in s.attribute_columns:
                n += 1
                out.append((n, c, s))
        return out

    def problems(self, table_columns: dict[str, list[str]] | None = None) -> list[tuple[int, str, str | None]]:
        """(source_id, problem, detail) for everything that blocks a load."""
        out: list[tuple[int, str, str | None]] = []
        name_count: dict[str, int] = {}
        for s in self.sources:
            for c in s.attribute_columns:
                name_count[c] = name_count.get(c, 0) + 1
        src_name_count: dict[str, int] = {}
        for s in self.sources:
            src_name_count[s.source_name] = src_name_count.get(s.source_name, 0) + 1
        for s in self.sources:
            for c in dict.fromkeys(s.attribute_columns):
                if name_count[c] > 1:
                    out.append((s.source_id, "repeated_attribute", c))
            if src_name_count[s.source_name] > 1:
                out.append((s.source_id, "repeated_source_name", s.source_name))
            if s.update_frequency not in TARGET_BY_FREQUENCY:
                out.append((s.source_id, "unknown_frequency", s.update_frequency))
            elif s.target_table != TARGET_BY_FREQUENCY[s.update_frequency]:
                out.append((s.source_id, "target_mismatch", s.target_table))
            if not s.attribute_columns:
                out.append((s.source_id, "empty_attribute_list", None))
            if table_columns is not None:
                present = set(table_columns.get(s.source_name, []))
                needed = list(s.attribute_columns)
                if s.update_frequency == MONTHLY:
                    needed += list(MONTHLY_PERIOD_COLS)
                elif s.update_frequency == DAILY:
                    needed += list(DAILY_PERIOD_COLS)
                for c in dict.fromkeys(needed):
                    if c not in present:
                        out.append((s.source_id, "missing_column", c))
        return out

    def validate(self, table_columns: dict[str, list[str]] | None = None) -> "Registry":
        problems = self.problems(table_columns)
        if problems:
            raise RegistryError(f"registry problems: {problems}")
        return self


# ---------------------------------------------------------------- schemas

_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(), "decimal(18,2)": T.DecimalType(18, 2),
}


def _schema(ddl: str) -> T.StructType:
    """Schema from ``"name type [not null], ..."`` (built without a session).  A
    ``varchar(n)`` is text whose length :func:`conform` enforces."""
    fields = []
    for part in ddl.split(","):
        words = part.split()
        name, type_name = words[0], words[1]
        longest = int(type_name[8:-1]) if type_name.startswith("varchar(") else None
        nullable = not (len(words) >= 4 and words[2].lower() == "not" and words[3].lower() == "null")
        fields.append(T.StructField(name, _TYPES["string" if longest else type_name], nullable,
                                    {"max_length": longest} if longest else None))
    return T.StructType(fields)


DIM_SOURCES_SCHEMA = _schema(
    "source_id int not null, source_name string not null, source_description string, "
    "update_frequency string, row_create_dtime timestamp_ntz, row_update_dtime timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
DIM_ATTRIBUTES_SCHEMA = _schema(
    "attribute_id int not null, attribute_name string not null, attribute_description string, "
    "data_type string, source_id int, update_frequency string, "
    "row_create_dtime timestamp_ntz, row_update_dtime timestamp_ntz"
)
LOAD_LOG_SCHEMA = _schema(
    "load_id bigint not null, source_id int, source_report_dt string, "
    "load_start_dtime timestamp_ntz, load_end_dtime timestamp_ntz, target_table string, "
    "load_status string, rows_loaded bigint, error_message string"
)
MONTHLY_SCHEMA = _schema(
    "client_id int not null, attribute_id int not null, report_dt string not null, "
    "attribute_value string, source_id int, row_update_dtime timestamp_ntz, "
    "row_loading_id bigint, row_hash_val string"
)
DAILY_SCHEMA = _schema(
    "client_id int not null, attribute_id int not null, attribute_value string, "
    "row_actual_from string not null, row_actual_to string, source_id int, "
    "row_update_dtime timestamp_ntz, row_loading_id bigint, row_hash_val string"
)
# Monthly layout keyed by a 64-bit client id, for loads that keep a stored key map.
MONTHLY_SCHEMA_LONG_KEY = T.StructType(
    [T.StructField("client_id", T.LongType(), False)] + MONTHLY_SCHEMA.fields[1:])
JOURNAL_SCHEMA = LOAD_LOG_SCHEMA

# The stored daily table adds its partition column, the month of the
# interval start (``yyyy-MM``); it is derived from the key, so every version
# of a key lives in one partition.
DAILY_STORED_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField("start_month", T.StringType(), False)])
HISTORY_SCHEMA = _schema(
    "source_id int, attribute_name varchar(255), start_date date, end_date date, "
    "is_current int, is_deleted int"
)
KEY_MAP_SCHEMA = _schema("raw_client_id string not null, client_id bigint not null")

TABLE_SCHEMAS = {
    "dim_sources": DIM_SOURCES_SCHEMA,
    "dim_attributes": DIM_ATTRIBUTES_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
    MONTHLY_TARGET: MONTHLY_SCHEMA,
    DAILY_TARGET: DAILY_SCHEMA,
    "dim_attributes_history": HISTORY_SCHEMA,
    "client_key_map": KEY_MAP_SCHEMA,
}

# Declared keys of the warehouse tables.
PRIMARY_KEYS = {
    "dim_sources": ("source_id",),
    "dim_attributes": ("attribute_id",),
    "load_log": ("load_id",),
    MONTHLY_TARGET: ("client_id", "attribute_id", "report_dt"),
    DAILY_TARGET: ("client_id", "attribute_id", "row_actual_from"),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast with ANSI rules.

    A value that cannot be cast fails the job, and so does a NULL in a column
    declared non-null or a text longer than its column allows, instead of being
    written silently.
    """
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in non-null column {f.name}"))).otherwise(c)
        if longest := f.metadata.get("max_length"):
            c = F.when(F.length(c) > longest, F.raise_error(F.lit(f"{f.name} longer than {longest} characters"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
