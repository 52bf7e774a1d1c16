"""Inputs shared by the jobs: the registry, the wide sources and the keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import DAILY_SCHEMA, MONTHLY_SCHEMA, Registry, SourceSpec, empty_frame
from attrhouse.operators import dedup, eav, keys
from attrhouse.sources import read_registry, read_table

# Run time stamped on catalog and log rows; injected so reruns are identical.
RUN_TIME = "2025-07-01 00:00:00"

WIDE_SOURCES = ("client_cards_daily", "credit_cards_info", "deb_cards_info")

#: Share of a source's rows from which an id counts as frequent.
FREQUENT = 0.01

#: Wide rows that a task gets when a source is dealt out.
ROWS_PER_TASK = 1_000_000


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str
    registry: Registry
    registry_df: DataFrame
    wide: dict[str, DataFrame]
    attribute_ids: dict[str, int] | None = None

    def __post_init__(self):
        # Ids always come from the whole registry, also when a job narrows
        # ``registry`` to some of its sources.
        if self.attribute_ids is None:
            self.attribute_ids = self.registry.attribute_ids()

    def narrowed(self, sources) -> "Inputs":
        """The same inputs with the registry narrowed to ``sources``."""
        return Inputs(self.spark, self.data_dir, Registry(tuple(sources)), self.registry_df, self.wide,
                      self.attribute_ids)

    def source(self, spec: SourceSpec) -> DataFrame:
        return self.wide[spec.source_name]

    def all_wide(self) -> list[DataFrame]:
        return list(self.wide.values())


def load_inputs(spark: SparkSession, data_dir: str, validate: bool = True) -> Inputs:
    """Read the registry and the wide sources.  The registry is checked by itself before
    any source is opened, then against the columns of the sources."""
    registry_df = read_table(spark, data_dir, "source_registry")
    registry = read_registry(spark, data_dir)
    if validate:
        registry.validate()
    wide = {s.source_name: read_table(spark, data_dir, s.source_name) for s in registry.sources}
    for name in WIDE_SOURCES:
        if name not in wide:
            wide[name] = read_table(spark, data_dir, name)
    if validate:
        registry.validate({name: df.columns for name, df in wide.items()})
    return Inputs(spark, data_dir, registry, registry_df, wide)


def client_keys(inputs: Inputs) -> DataFrame:
    """Surrogate keys over the raw ids of every wide source (fails on a NULL id)."""
    return keys.surrogate_keys([inputs.wide[n] for n in _key_sources(inputs)])


def _key_sources(inputs: Inputs) -> list[str]:
    names = dict.fromkeys([*WIDE_SOURCES, *(s.source_name for s in inputs.registry.sources)])
    return [n for n in names if n in inputs.wide]


def monthly_winners(df: DataFrame) -> DataFrame:
    return dedup.keep_last(df, dedup.MONTHLY_KEY, dedup.MONTHLY_WINNER)


def daily_winners(df: DataFrame) -> DataFrame:
    return dedup.keep_last(df, dedup.DAILY_KEY, dedup.DAILY_WINNER)


def partitions_for(spark: SparkSession, rows: int) -> tuple[int, ...]:
    """The number of partitions to deal out ``rows`` wide rows to, if the session's own number is
    too small for ``ROWS_PER_TASK``; otherwise nothing, which lets Spark join small ones."""
    needed = -(-rows // ROWS_PER_TASK)
    return (needed,) if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else ()


def frequent_ids(src: DataFrame) -> tuple[list[str], int]:
    """Ids on more than the share ``FREQUENT`` of the rows, and the number of rows.  The
    candidates include all of these ids and some others, so they are counted."""
    candidates = [i for i in src.freqItems(["id"], FREQUENT).first()[0] or () if i is not None]
    counts = dict(tuple(r) for r in src.groupBy(F.when(F.col("id").isin(candidates), F.col("id")).alias("id")).count().collect())
    total = sum(counts.values())
    return [i for i, n in counts.items() if i is not None and n > FREQUENT * total], total


def keyed_winners(src: DataFrame, client_map: DataFrame, winners: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The winners of ``src`` with their client keys.

    The rows are dealt out by client, which serves the choice of the winners as well
    as the join, so they move once, to more tasks the more rows there are.  An id on a large
    share of the rows, as a placeholder has, would end in one task; its rows are reduced to
    winners before they move.
    """
    frequent, rows = frequent_ids(src)
    partitions = partitions_for(src.sparkSession, rows)
    if not frequent:
        return keys.attach_keys(winners(src.repartition(*partitions, "id")), client_map)
    is_frequent = F.coalesce(F.col("id").isin(frequent), F.lit(False))
    return keys.attach_keys(winners(src.where(~is_frequent).repartition(*partitions, "id")), client_map).unionByName(
        keys.attach_keys(winners(src.where(is_frequent)), client_map))


def monthly_facts(inputs: Inputs, client_map: DataFrame, where=None, key_type: str = "int") -> DataFrame:
    """Monthly SCD1 rows of every monthly source.

    Wide rows are deduplicated first (winner per id and report_dt), then
    keyed, then unpivoted, so the shuffles move wide rows rather than the
    4-11 times more EAV rows.
    """
    ids = inputs.attribute_ids
    parts = []
    for spec in inputs.registry.monthly:
        src = inputs.source(spec)
        if where is not None:
            src = src.where(where)
        parts.append(eav.monthly_eav(keyed_winners(src, client_map, monthly_winners), spec, ids, key_type))
    return reduce(DataFrame.unionByName, parts) if parts else empty_frame(inputs.spark, MONTHLY_SCHEMA)


def daily_facts(inputs: Inputs, client_map: DataFrame, where=None, winners_where=None, key_type: str = "int") -> DataFrame:
    """Daily SCD2 rows of every daily source, intervals copied as delivered.

    ``where`` filters source rows before the winners are chosen (a slice
    filter); ``winners_where`` filters the winning wide rows before they are
    keyed and unpivoted (an as-of filter, which depends on the winner).
    """
    ids = inputs.attribute_ids
    parts = []
    for spec in inputs.registry.daily:
        src = inputs.source(spec)
        if where is not None:
            src = src.where(where)
        won = keyed_winners(src, client_map, daily_winners)
        if winners_where is not None:
            won = won.where(winners_where)
        parts.append(eav.daily_eav(won, spec, ids, key_type))
    return reduce(DataFrame.unionByName, parts) if parts else empty_frame(inputs.spark, DAILY_SCHEMA)


def slice_rows(inputs: Inputs) -> DataFrame:
    """(source_id, source_report_dt, rows_loaded) of every slice of every source."""
    parts = [
        inputs.source(spec).groupBy(F.col(spec.slice_col).alias("source_report_dt"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(spec.source_id).cast("int").alias("source_id"), "source_report_dt", "rows_loaded")
        for spec in inputs.registry.sources
    ]
    return reduce(DataFrame.unionByName, parts)


def target_of(inputs: Inputs):
    """Column expression: the registry's target table of ``source_id``."""
    expr = None
    for s in inputs.registry.sources:
        cond = F.col("source_id") == s.source_id
        expr = F.when(cond, F.lit(s.target_table)) if expr is None else expr.when(cond, F.lit(s.target_table))
    return expr
