"""Contacts whose managing system differs from that of their site, kept up to date while cells stream in.

Two stateful steps. The first keeps the newest version of each contact's site and system, and tells the sites
concerned when either changes. The second keeps the systems of sites and the contacts that belong to them, and
reports the disagreements that begin, change or end. Newest is decided by the versions themselves, so late and
repeated cells do no harm. Both keep the state of many keys together and handle their rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cellvet.functions.text import decode_utf8
from cellvet.streaming.common import (
    as_stream_path, batch_writer, key_group, latest_per_key, newest_versions, pack_rows, read_batches, state_on_disk,
    stream_cells, unpack_rows,
)
from cellvet.udf import ship_by_value

ship_by_value(__name__)

SITE_OF, SYSTEM = "IdSite", "tGerance"
#: What a site learns: its own system (no ``contact``), or a contact's, without ``value`` once it belongs elsewhere.
NEWS = "site_key string, contact string, ts bigint, raw binary, value string"
CHANGES = "row_key string, site_key string, contact_value string, site_value string, since_ms bigint"
VERSION = [("ts", pa.int64()), ("raw", pa.binary()), ("value", pa.string())]
#: State of the first step: newest versions; of the second: newest systems of sites, and what contacts said.
VERSIONS = pa.schema([("row_key", pa.string()), ("qualifier", pa.string()), *VERSION])
LINKS = pa.schema([("site_key", pa.string()), ("contact", pa.string()), *VERSION])


class KeyGroup(StatefulProcessor):
    """Keeps the rows of a group of keys: ``step`` takes those and new parts, and gives what to keep and to report."""

    def __init__(self, step: Callable, schema: pa.Schema) -> None:
        self.step, self.schema = step, schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("kept", "rows binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        packed = self.kept.get() if self.kept.exists() else (None,)
        new, told = self.step(unpack_rows(packed[0], self.schema), rows)
        self.kept.update((pack_rows(new, self.schema),))
        yield told

    def close(self) -> None:
        pass


def contact_links(versions: pd.DataFrame) -> pd.DataFrame:
    """``ts, raw, value`` of each contact's site, and the same of its system with the suffix ``_system``."""
    known = versions.drop(columns="qualifier").set_index("row_key").astype({"ts": "Int64"})
    return known[versions["qualifier"].to_numpy() == SITE_OF].join(
        known[versions["qualifier"].to_numpy() == SYSTEM], how="left", rsuffix="_system"
    )


def tell_sites(old: pd.DataFrame, parts: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Cells of contacts to news for the sites they belong to, and for those they left."""
    names = ["row_key", "qualifier"]
    fresh = newest_versions((part[VERSIONS.names] for part in parts), names)
    new = newest_versions([old, fresh], names)
    touched = fresh["row_key"].unique()
    was, now = (contact_links(v[v["row_key"].isin(touched)]) for v in (old, new))
    site_was = was["value"].reindex(now.index)
    left = site_was[site_was.notna() & (site_was != now["value"])]
    joined = now[now["ts_system"].notna()]
    gone = pd.DataFrame({"site_key": left, "contact": left.index, "ts": 0, "value": None})
    came = pd.DataFrame({
        "site_key": joined["value"], "contact": joined.index, "ts": joined[["ts", "ts_system"]].max(axis=1),
        "value": joined["value_system"],
    })
    news = pd.concat([part.astype({"ts": "int64"}) for part in (gone, came)], ignore_index=True)
    return new, news.assign(raw=None)[LINKS.names]


def disagreements(links: pd.DataFrame) -> pd.DataFrame:
    """``contact_value, site_value, since_ms`` by contact and site, where both are known and differ."""
    own = links["contact"].isna()
    both = links[~own].merge(links[own], on="site_key", suffixes=("", "_site"))
    both = both[both["value"] != both["value_site"]]
    since = both[["ts", "ts_site"]].max(axis=1).astype("Int64")
    out = both.assign(row_key=both["contact"], contact_value=both["value"], site_value=both["value_site"], since_ms=since)
    return out[["row_key", "site_key", "contact_value", "site_value", "since_ms"]]


def compare_contacts(old: pd.DataFrame, parts: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """News about sites and their contacts to the disagreements that begin, change or end."""
    news = pd.concat([part[LINKS.names] for part in parts], ignore_index=True)
    own, own_news = old["contact"].isna(), news["contact"].isna()
    systems = newest_versions([old[own], news[own_news]], ["site_key"])
    # what a contact says now replaces what it said before
    contacts = pd.concat([old[~own], news[~own_news]]).drop_duplicates(["site_key", "contact"], keep="last")
    new = pd.concat([systems, contacts[contacts["value"].notna()]], ignore_index=True)
    names = ["row_key", "site_key"]
    was, now = disagreements(old), disagreements(new)
    begun = now.merge(was, how="left", indicator="_known")
    ended = was[names].merge(now[names], how="left", indicator="_known")
    ended = ended[ended["_known"] == "left_only"].assign(contact_value=None, site_value=None, since_ms=None)
    changes = [begun[begun["_known"] == "left_only"], ended.astype({"since_ms": "Int64"})]
    return new, pd.concat(changes, ignore_index=True).drop(columns="_known")


def start_site_disagreements(
    spark: SparkSession, contacts: str, sites: str, out: str, checkpoint: str, placeholder: str,
    available_now: bool = True, files_per_batch: int | None = None,
):
    """Start the stream from two folders of cells; changes go to ``out``, batch by batch.

    ``placeholder`` is the key that stands for no site. A stopped stream goes on from ``checkpoint``.
    """
    version = ["ts", F.col("value").alias("raw"), decode_utf8("value").alias("value")]
    cells = stream_cells(spark, as_stream_path(contacts), files_per_batch).where(
        (F.col("family") == "d") & F.col("qualifier").isin(SITE_OF, SYSTEM)
    )
    grouped = lambda df, key: df.withColumn("key_group", key_group(key)).groupBy("key_group")
    links = grouped(cells.select("row_key", "qualifier", *version), "row_key").transformWithStateInPandas(
        KeyGroup(tell_sites, VERSIONS), NEWS, outputMode="Append", timeMode="None"
    )
    own = stream_cells(spark, as_stream_path(sites), files_per_batch).where(
        (F.col("family") == "d") & (F.col("qualifier") == SYSTEM)
    )
    news = links.unionByName(own.select(F.col("row_key").alias("site_key"), F.lit(None).cast("string").alias("contact"), *version))
    changes = grouped(news.where(F.col("site_key") != placeholder), "site_key").transformWithStateInPandas(
        KeyGroup(compare_contacts, LINKS), CHANGES, outputMode="Append", timeMode="None"
    )
    writer = changes.writeStream.foreachBatch(batch_writer(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def current_disagreements(spark: SparkSession, out: str) -> DataFrame:
    """The disagreements that hold after everything read so far."""
    last = latest_per_key(read_batches(spark, out, CHANGES), ["row_key", "site_key"])
    return last.where(F.col("since_ms").isNotNull()).select(*[c.split()[0] for c in CHANGES.split(", ")])
