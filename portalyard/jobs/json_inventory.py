"""Track schema drift in the portals' JSON across crawls, to detect changes before they break a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.operators.catalog.crawls import crawl_numbers, files_for_crawls
from portalyard.operators.catalog.json_paths import catalog_json_paths, path_drift
from portalyard.sources.store import Store


def update_inventory(crawls: DataFrame, out: str) -> Store:
    """Store each crawl's JSON ``paths`` and the ``drift`` between crawls, parsing only crawls not yet in the store.

    The latest stored crawl is reprocessed if it is in the input, since it may have had late-arriving files. Crawls
    may arrive in any order, and those already stored can be omitted from the input.
    """
    store = Store(crawls.sparkSession, out)
    processed = store.properties.get("inventoried_crawls", [])
    pending = [
        crawl_no for crawl_no in crawl_numbers(crawls) if crawl_no not in processed[:-1]
    ]
    replaced_keys = store.spark.createDataFrame(list(zip(pending)), "crawl_no int")
    store.upsert(
        "paths",
        catalog_json_paths(files_for_crawls(crawls, *pending), "crawl_no"),
        ["crawl_no"],
        replaced_keys,
    )
    store.write("drift", path_drift(store.read("paths")))
    store.properties["inventoried_crawls"] = sorted({*processed, *pending})
    store.commit()
    return store
