"""Measure how long each change in the live feed takes to appear in a crawl, using a stream-stream interval join.

Both sides are buffered in Spark's state store. There is no watermark, so a change and a crawl match no matter how late
either arrives. The state is a few numbers per change and entry and is never evicted, so set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider for a long-running feed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from portalyard.functions.times import parse_iso_timestamp
from portalyard.operators.catalog.changes import IS_DELETE
from portalyard.operators.catalog.crawls import catalog_files, entries
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.ordering import first_per_key
from portalyard.sources.store import Store
from portalyard.streaming.feeds import merge_into

_MATCH_PRIORITY_ORDER = (
    "array_position(array('seen', 'unconfirmed', 'uncrawled'), status)",
    "lag_seconds",
    "crawl_no",
    "path",
)


def match_changes_to_crawls(
    changes_df: DataFrame, crawls_df: DataFrame, window_days: int = 30, n_salts: int = 4
) -> DataFrame:
    """Join each non-delete change to the crawl entries for its resource in the following ``window_days``.

    Every such change yields one row with ``status`` ``uncrawled``, plus one row per matching entry. An entry at least
    as recent as the change is ``seen`` and includes its file and ``lag_seconds``; any other is ``unconfirmed``. The
    inputs may be streaming or batch DataFrames.

    The join key includes the resource and a time bucket, so a row is only compared with rows close to it in time. To
    mitigate skew from hot resources, changes are salted into ``n_salts`` groups and entries are replicated to each.
    """
    window_seconds = window_days * 86_400
    upserts_df = with_members(
        changes_df.filter(f"NOT {IS_DELETE}"), "updated_at"
    ).selectExpr(
        "change_id",
        "resource_id",
        "unix_seconds(changed_at) AS changed",
        f"{parse_iso_timestamp('updated_at')} AS version",
    )
    period_expr = f"explode(array(floor(changed / {window_seconds}), floor(changed / {window_seconds}) + 1)) AS period"
    salted_changes_df = upserts_df.selectExpr(
        "*", period_expr, f"int(pmod(change_id, {n_salts:d})) AS share"
    )
    salted_entries_df = entries(
        catalog_files(crawls_df), "resource_id", "updated_at"
    ).selectExpr(
        "* EXCEPT (pos, updated_at)",
        f"{parse_iso_timestamp('updated_at')} AS shown",
        f"floor(mtime / {window_seconds}) AS period",
        f"explode(sequence(0, {n_salts - 1:d})) AS share",
    )
    joined_df = salted_changes_df.join(
        salted_entries_df, ["resource_id", "period", "share"]
    ).filter(f"mtime BETWEEN changed AND changed + {window_seconds}")
    seen_expr = "IF(shown >= version, struct(path, crawl_no, mtime - changed AS lag_seconds), NULL) AS seen"
    matched_df = joined_df.selectExpr("*", seen_expr).selectExpr(
        "change_id",
        "resource_id",
        "IF(seen IS NULL, 'unconfirmed', 'seen') AS status",
        "seen.*",
    )
    fallback_df = upserts_df.selectExpr(
        "change_id", "resource_id", "'uncrawled' AS status"
    )
    return matched_df.unionByName(fallback_df, allowMissingColumns=True)


def keep_first_sightings(store: Store, sightings: DataFrame) -> None:
    """Upsert each change's highest-priority row from :func:`match_changes_to_crawls` into ``lags``.

    A late-arriving file can still reduce a stored lag.
    """
    merge_into(
        store,
        "lags",
        ["change_id"],
        sightings,
        partial(first_per_key, key=["change_id"], order_by=_MATCH_PRIORITY_ORDER),
    )
    store.commit()
