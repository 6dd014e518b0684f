"""Landing new releases: listings -> drop known apps -> enrich with details -> raw lake rows.

The anti join against the lake runs before details are joined, so known apps
are never enriched.  Apps whose details are missing or failed are returned
as rejects with the reason, so they stay unknown and are retried next run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewatch.functions.dates import iso_day, release_or_sentinel
from releasewatch.functions.ids import number_rows
from releasewatch.operators import extract as ex
from releasewatch.operators.conform import known_app_ids
from releasewatch.session import staged
from releasewatch.sources.captures import latest_captures

LAKE_COLUMNS = ["store_name", "app_id", "url", "title", "release", "publishers", "developers",
                "genres", "description", "requirements", "is_free", "price", "currency", "image",
                "fetched_at", "pos", "year", "month", "day"]


def lake_keys(lake: DataFrame, store: str) -> DataFrame:
    """App ids already landed for one store, exact text."""
    return (lake.filter((F.col("store_name") == store) & F.col("app_id").isNotNull())
            .select("app_id").distinct())


def without_known(captures: DataFrame, lake: DataFrame, store: str) -> DataFrame:
    """Detail captures (keyed by app id) without those of landed apps, so only new apps are parsed."""
    return captures.join(lake_keys(lake, store).withColumnRenamed("app_id", "key"), "key", "left_anti")


def _latest_anchor(rows: DataFrame, cols: list) -> DataFrame:
    """One row per app id: the one from the latest-fetched page, then the lowest position."""
    order = F.struct((-F.unix_micros("fetched_at")).alias("_t"), F.col("pos").alias("_p"),
                     F.col("key").alias("_k"), *[F.col(c) for c in cols])
    return rows.groupBy("app_id").agg(F.min(order).alias("a")).select(
        "app_id", *[F.col(f"a.{c}").alias(c) for c in cols])


def with_release_parts(df: DataFrame) -> DataFrame:
    d = release_or_sentinel(F.col("release"))
    return df.withColumns({"year": F.year(d).cast("int"), "month": F.month(d).cast("int"),
                           "day": F.dayofmonth(d).cast("int")})


def steam_ingest(captures: DataFrame, lake: DataFrame):
    """New Steam releases of the latest listing pages, enriched with their app details.

    Returns (landed rows, rejects of (store_name, app_id, error)).
    """
    anchors = (ex.steam_listings(captures)
               .filter(F.col("app_id").isNotNull() & (F.col("app_id") != ""))
               .join(lake_keys(lake, "steam"), "app_id", "left_anti"))
    anchors = _latest_anchor(anchors, ["url", "title", "release", "fetched_at", "pos"])
    details = ex.steam_details(without_known(captures, lake, "steam")) \
        .withColumnRenamed("error", "detail_error").withColumn("_found", F.lit(True))
    # Stored once: landed rows and rejects are two parts of it.
    joined = staged(anchors.join(details, "app_id", "left"), "steam-details")
    # Usable details always have a list of publishers, if an empty one.
    reason = F.when(F.col("_found").isNull(), F.lit("no details")).when(
        F.col("publishers").isNull(), F.coalesce("detail_error", F.lit("request failed")))
    rejects = joined.filter(reason.isNotNull()).select(
        F.lit("steam").alias("store_name"), "app_id", reason.alias("error"))
    landed = joined.filter(reason.isNull()).select(
        F.lit("steam").alias("store_name"), "app_id", "url", "title", "release",
        "publishers", "developers", "genres", "description",
        F.coalesce("requirements", ex.null_requirements()).alias("requirements"),
        "is_free", F.coalesce("price", F.lit(0)).cast("long").alias("price"), "currency", "image",
        "fetched_at", "pos")
    return with_release_parts(landed).select(*LAKE_COLUMNS), rejects


def gog_ingest(captures: DataFrame, lake: DataFrame):
    """New GOG releases of the latest new-release pages, enriched with their product pages."""
    tiles = (ex.gog_listings(captures)
             .filter(F.col("url").isNotNull() & (F.col("url") != ""))
             .join(lake_keys(lake, "gog"), "app_id", "left_anti"))
    tiles = _latest_anchor(tiles, ["url", "image", "fetched_at", "pos"])
    details = ex.gog_details(without_known(captures, lake, "gog")) \
        .withColumnRenamed("error", "detail_error").withColumn("_found", F.lit(True))
    joined = staged(tiles.join(details, "app_id", "left"), "gog-details")
    reason = F.when(F.col("_found").isNull(), F.lit("no product page")).otherwise(F.col("detail_error"))
    rejects = joined.filter(reason.isNotNull()).select(
        F.lit("gog").alias("store_name"), "app_id", reason.alias("error"))
    landed = joined.filter(reason.isNull()).select(
        F.lit("gog").alias("store_name"), "app_id", "url", "title",
        F.date_format("release", "yyyy-MM-dd").alias("release"),
        "publishers", "developers", "genres", "description", "requirements", "is_free",
        F.col("price").cast("long").alias("price"), "currency", "image", "fetched_at", "pos")
    return with_release_parts(landed).select(*LAKE_COLUMNS), rejects


def epic_candidates(captures: DataFrame, lake: DataFrame) -> DataFrame:
    """Unknown Epic offers of mapped products, joined to their latest offer details."""
    mapped = ex.epic_product_map(captures).select("slug").distinct()
    offers = (ex.epic_listings(captures).join(mapped, "slug", "left_semi")
              .join(lake_keys(lake, "epic"), "app_id", "left_anti"))
    first = offers.groupBy("app_id").agg(F.min(F.struct("slug", "url", "title")).alias("o")) \
        .select("app_id", "o.slug", "o.url", "o.title")
    details = ex.epic_details(without_known(captures, lake, "epic"), with_fetched_at=True)
    return first.join(details, "app_id")


def capture_rejects(captures: DataFrame, lake: DataFrame) -> DataFrame:
    """Listed releases missing from the lake whose latest details can't be used, once each.

    ``reason`` is ``missing`` without a detail capture, ``request`` when its
    status isn't 200, else ``content``; the capture's status, error and time
    come with it.
    """
    mapped = ex.epic_product_map(captures).select(F.col("slug").alias("key")).distinct() \
        .withColumn("_mapped", F.lit(True))
    listed = ex.new_listings(captures, known_app_ids(lake)).join(mapped, "key", "left") \
        .filter((F.col("store_name") != "epic") | F.col("_mapped")).select("store_name", "app_id").distinct()
    steam, gog, epic = (without_known(captures, lake, store) for store in ("steam", "gog", "epic"))
    usable = (ex.steam_details(steam).filter("publishers is not null").select(F.lit("steam").alias("store_name"), "app_id")
              .unionByName(ex.gog_details(gog).filter("error is null").select(F.lit("gog").alias("store_name"), "app_id"))
              .unionByName(ex.epic_details(epic).filter("error is null").select(F.lit("epic").alias("store_name"), "app_id")))
    kind = F.when(F.col("store_name") == "gog", "product").otherwise("detail")
    latest = latest_captures(captures.filter(F.col("kind") == kind)).select(
        "store_name", F.col("key").alias("app_id"), "status", "error", "fetched_at", F.lit(True).alias("_found"))
    reason = (F.when(F.col("_found").isNull(), "missing")
              .when(F.col("status").isNull() | (F.col("status") != 200), "request").otherwise("content"))
    return (listed.join(usable, ["store_name", "app_id"], "left_anti")
            .join(latest, ["store_name", "app_id"], "left")
            .select("store_name", "app_id", reason.alias("reason"), "status", "error", "fetched_at"))


def epic_ingest(captures: DataFrame, lake: DataFrame, day: date) -> DataFrame:
    """Unknown Epic offers whose release text names ``day``; pos ranks them by slug."""
    return epic_backfill(captures, lake, day, day)


def epic_backfill(captures: DataFrame, lake: DataFrame, first: date, last: date) -> DataFrame:
    """Unknown Epic offers released on any day of ``[first, last]``, each under its own day.

    Positions restart every day (rank by slug); the numbering is spread over
    many tasks even when one day holds most offers.
    """
    rows = epic_candidates(captures, lake).withColumn("_day", iso_day(F.col("release")))
    rows = rows.filter(F.col("_day").between(F.lit(first), F.lit(last)))
    ranked = number_rows(rows, ["slug", "app_id"], "_rank", group_cols=("_day",))
    return ranked.select(
        F.lit("epic").alias("store_name"), "app_id", "url", "title", "release",
        "publishers", "developers", "genres", "description", "requirements", "is_free",
        "price", "currency", "image", "fetched_at", (F.col("_rank") - 1).cast("int").alias("pos"),
        F.year("_day").cast("int").alias("year"), F.month("_day").cast("int").alias("month"),
        F.dayofmonth("_day").cast("int").alias("day"))


def append_lake(landed: DataFrame, path: str) -> None:
    """Append landed rows to the raw lake, partitioned by release year, month and day.

    Rows are gathered by day and balanced by size: a busy release day is
    written by as many tasks as it needs, while quiet days stay few files.
    """
    (landed.hint("rebalance", F.col("year"), F.col("month"), F.col("day"))
     .write.mode("append").partitionBy("year", "month", "day").parquet(path))
