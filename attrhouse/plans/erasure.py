"""Erasing clients from a published warehouse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import DAILY_TARGET, KEY_MAP_SCHEMA, MONTHLY_TARGET
from attrhouse.operators.keys import KEY, RAW
from attrhouse.plans.warehouse import read_published, write_daily, write_monthly
from attrhouse.sources import files, snapshots
from attrhouse.sources.sinks import overwrite_table, read_stored


#: Up to so many erased keys (16 MB) are sent to every task, which spares moving the facts.
SENT_KEYS = 1_000_000


class Erasure(NamedTuple):
    #: One row per requested client: raw_client_id, had_key, monthly_rows, daily_rows.
    receipt: DataFrame
    #: Folders that still hold erased clients because an earlier run wrote them; delete them.
    left_over: list[str]


def erase_clients(spark: SparkSession, root: str, requests: DataFrame) -> Erasure:
    """Takes the clients of ``requests`` (raw_client_id) out of both fact tables and the key map.

    Ids match as exact text; repeated and NULL requests do not count.  The three tables are
    written anew without the clients and published together, so a run that stops leaves the
    warehouse as it was.  Then the replaced files are removed, and with them the earlier
    versions.  The version notes the largest key ever given out, so no later load gives an
    erased key to another client.  Clients that the sources still deliver come back, under
    new keys, with the next load.

    A client has rows in nearly every month, so all partitions are rewritten: collect
    requests and erase them in one run.
    """
    version = snapshots.read_version(spark, root)
    facts = read_published(spark, root)
    key_map = read_stored(spark, f"{root}/{version.parts['client_key_map']}", KEY_MAP_SCHEMA)
    asked = requests.select(F.col(RAW).cast("string").alias(RAW)).where(F.col(RAW).isNotNull()).distinct()
    asked = asked.join(key_map, RAW, "left").checkpoint()
    keys = asked.where(F.col(KEY).isNotNull()).select(KEY)
    if (known := keys.count()) <= SENT_KEYS:
        keys = F.broadcast(keys)

    def rows_of(table: str, name: str) -> DataFrame:
        return facts[table].select(KEY).join(keys, KEY).groupBy(KEY).agg(F.count(F.lit(1)).alias(name))

    # counted now, as the files it is counted from are about to go
    receipt = (asked.join(rows_of(MONTHLY_TARGET, "monthly_rows"), KEY, "left").join(rows_of(DAILY_TARGET, "daily_rows"), KEY, "left")
               .select(RAW, F.col(KEY).isNotNull().alias("had_key"), F.coalesce("monthly_rows", F.lit(0)).alias("monthly_rows"),
                       F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"))).checkpoint()
    if known:
        folder = files.new_folder(f"{root}/erasures")
        write_monthly(facts[MONTHLY_TARGET].join(keys, KEY, "left_anti"), f"{folder}/{MONTHLY_TARGET}")
        write_daily(facts[DAILY_TARGET].join(keys, KEY, "left_anti"), f"{folder}/{DAILY_TARGET}")
        overwrite_table(key_map.join(keys, KEY, "left_anti"), f"{folder}/client_key_map", KEY_MAP_SCHEMA, sort_by=(RAW,))
        written = {name: f"{folder.removeprefix(f'{root}/')}/{name}" for name in (MONTHLY_TARGET, DAILY_TARGET, "client_key_map")}
        highest = max(key_map.agg(F.max(KEY)).first()[0], version.given_out.get(KEY, 0))
        snapshots.publish(spark, root, version, version.parts | written, given_out=version.given_out | {KEY: highest})
    return Erasure(receipt, snapshots.remove_replaced(spark, root))
