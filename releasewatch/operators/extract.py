"""Extraction: saved store documents -> listing rows and release detail records.

Input is always the latest capture per key.  JSON documents are flattened
with ``from_json`` against declared schemas (JVM, no Python).  HTML pages are
read by small Python parsers; Spark spreads the pages over tasks and the
parsed fields are finished with column expressions.  A bad document yields a
row with ``error`` set and never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, MapType, StringType, StructField, StructType,
)

from releasewatch.functions import html
from releasewatch.sources.captures import failed, latest_of
from releasewatch.sources.schemas import ATTRIBUTE_MAP

STEAM_APP_PREFIX = "https://store.steam.example/app"
EPIC_STORE_PREFIX = "https://store.epic.example/en-US/p/"
GOG_MAX_TILES = 12
GOG_MAX_DETAIL_ROWS = 7

NOT_FOUND = "Data not found or incomplete"

STR_LIST = ArrayType(StringType())


def empty_list() -> Column:
    return F.array().cast("array<string>")


def null_requirements() -> Column:
    return F.struct(F.lit(None).cast("string").alias("minimum"))


def _f(name, t):
    return StructField(name, t, True)


# ---------------------------------------------------------------------------
# Steam

STEAM_LISTING_ROWS = ArrayType(StructType([
    _f("pos", IntegerType()), _f("url", StringType()), _f("app_id", StringType()), _f("title", StringType()),
    _f("release", StringType())]))


def listed_rows(pages: DataFrame, read: Callable[[Column], Column]) -> DataFrame:
    """The rows that ``read`` finds on each page, with the page's key and time."""
    return pages.select("key", "fetched_at", read("body").alias("_rows")).select("key", "fetched_at", F.inline("_rows"))


def steam_listings(captures: DataFrame, prefix: str = STEAM_APP_PREFIX) -> DataFrame:
    """Game anchors of the latest Steam search pages, in document order per page."""
    pages = latest_of(captures, "steam", "listing").select("key", "fetched_at", "body")
    return listed_rows(pages, html.reader(html.steam_listing_rows, STEAM_LISTING_ROWS, prefix=prefix))


STEAM_DETAIL_JSON = MapType(StringType(), StructType([
    _f("success", BooleanType()),
    _f("data", StructType([
        _f("publishers", STR_LIST), _f("developers", STR_LIST),
        _f("short_description", StringType()),
        _f("pc_requirements", StringType()),
        _f("is_free", BooleanType()),
        _f("price_overview", StructType([_f("currency", StringType()), _f("final", LongType())])),
        _f("genres", ArrayType(StructType([_f("id", StringType()), _f("description", StringType())]))),
        _f("header_image", StringType()),
    ])),
]))


def steam_details(captures: DataFrame) -> DataFrame:
    """One record per app from its latest app-detail response, or the reason it is unusable.

    ``pc_requirements`` is read as text so both an object and ``[]`` parse;
    its ``minimum`` is taken only when the text is a JSON object.
    """
    # A column of its own, as Spark would parse the text again for each field below.
    docs = latest_of(captures, "steam", "detail").withColumn(
        "_entry", F.from_json(F.col("body"), STEAM_DETAIL_JSON)[F.col("key")])
    entry = F.col("_entry")
    data = entry["data"]
    transport = F.col("status").isNull() | (F.col("status") != 200)
    error = (F.when(transport, F.col("error"))
             .when(~F.coalesce(entry["success"], F.lit(False)), F.lit(NOT_FOUND)))
    pc = data["pc_requirements"]
    requirements = F.struct(
        F.when(F.ltrim(pc).startswith("{"), F.get_json_object(pc, "$.minimum")).alias("minimum"))
    # A failed request can lack an error text, so the text doesn't say whether there are details.
    ok = ~transport & F.coalesce(entry["success"], F.lit(False))
    return docs.select(
        F.col("key").alias("app_id"),
        error.alias("error"),
        F.when(ok, F.coalesce(data["publishers"], empty_list())).alias("publishers"),
        F.when(ok, F.coalesce(data["developers"], empty_list())).alias("developers"),
        F.when(ok, data["short_description"]).alias("description"),
        F.when(ok, requirements).alias("requirements"),
        F.when(ok, F.coalesce(data["is_free"], F.lit(False))).alias("is_free"),
        F.when(ok, data["price_overview"]["final"]).alias("price"),
        F.when(ok, data["price_overview"]["currency"]).alias("currency"),
        F.when(ok, F.coalesce(F.transform(data["genres"], lambda g: g["description"]), empty_list()))
        .alias("genres"),
        F.when(ok, data["header_image"]).alias("image"))


# ---------------------------------------------------------------------------
# GOG

GOG_TILE_ROWS = ArrayType(StructType([
    _f("pos", IntegerType()), _f("url", StringType()), _f("app_id", StringType()), _f("image", StringType())]))


def gog_listings(captures: DataFrame, max_tiles: int = GOG_MAX_TILES) -> DataFrame:
    """Complete tiles among the first ``max_tiles`` of each latest GOG new-release page."""
    pages = latest_of(captures, "gog", "listing").select("key", "fetched_at", "body")
    return listed_rows(pages, html.reader(html.gog_tile_rows, GOG_TILE_ROWS, max_tiles=max_tiles))


GOG_PRODUCT_FIELDS = StructType([
    _f("has_details", BooleanType()), _f("attributes", ATTRIBUTE_MAP),
    _f("title", StringType()), _f("price_text", StringType()), _f("has_description", BooleanType()),
    _f("description", StringType())])


def gog_product_pages(captures: DataFrame, max_rows: int = GOG_MAX_DETAIL_ROWS) -> DataFrame:
    """Raw parts of every latest GOG product page that was fetched with a body."""
    docs = (latest_of(captures, "gog", "product")
            .filter((F.col("status") == 200) & F.col("body").isNotNull() & (F.col("body") != ""))
            .select("key", "body"))
    fields = html.reader(html.gog_product_fields, GOG_PRODUCT_FIELDS, max_rows=max_rows)
    return docs.select("key", fields("body").alias("_page")).select("key", "_page.*")


def gog_attributes(captures: DataFrame) -> DataFrame:
    """Label -> value map of each product page's detail table (null without a details div)."""
    return gog_product_pages(captures).select("key", "attributes")


def _attr(name: str) -> Column:
    return F.col("attributes")[F.lit(name)]


def gog_details(captures: DataFrame) -> DataFrame:
    """Release fields of every GOG product page, or the first missing or unreadable part."""
    pages = gog_product_pages(captures)
    rel_text = _attr("Release date:")
    iso = F.regexp_extract(rel_text, r"(\d{4}-\d{2}-\d{2})", 1)
    release = F.coalesce(F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")),
                         F.try_to_date(rel_text, "MMMM d, yyyy"))
    company = _attr("Company:")
    parts = F.split(company, " / ")
    price = F.expr("try_cast(trim(replace(price_text, '.', '')) AS BIGINT)")
    error = (F.when(F.col("title").isNull(), F.lit("missing title"))
             .when(F.col("price_text").isNull(), F.lit("missing price"))
             .when(~F.col("has_details"), F.lit("missing details"))
             .when(rel_text.isNull(), F.lit("missing release date"))
             .when(release.isNull(), F.lit("unreadable release date"))
             .when(company.isNull(), F.lit("missing company"))
             .when(F.size(parts) > 2, F.lit("unreadable company"))
             .when(price.isNull(), F.lit("unreadable price"))
             .when(F.col("description").isNull(), F.lit("missing description"))
             .when(_attr("Genre:").isNull(), F.lit("missing genre")))
    ok = error.isNull()
    developer = parts[0]
    publisher = F.when(F.size(parts) == 2, parts[1]).otherwise(parts[0])
    return pages.select(
        F.col("key").alias("app_id"), error.alias("error"),
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, price).alias("price"),
        F.when(ok, price == 0).alias("is_free"),
        F.when(ok, F.lit("GBP")).alias("currency"),
        F.when(ok, F.array(developer)).alias("developers"),
        F.when(ok, F.array(publisher)).alias("publishers"),
        F.when(ok, F.struct(_attr("Size:").alias("minimum"))).alias("requirements"),
        F.when(ok, F.split(_attr("Genre:"), " - ")).alias("genres"),
        F.when(ok, release).alias("release"),
        F.when(ok, F.col("description")).alias("description"))


# ---------------------------------------------------------------------------
# Epic

EPIC_PRODUCT_JSON = StructType([_f("pages", ArrayType(StructType([
    _f("offer", StructType([_f("id", StringType())]))])))])


def epic_listings(captures: DataFrame, prefix: str = EPIC_STORE_PREFIX) -> DataFrame:
    """Offers named by the latest Epic product documents (key = slug), one row per (slug, offer)."""
    docs = latest_of(captures, "epic", "product").filter(~failed(F.col("status"), F.col("error")))
    pages = docs.select(F.col("key").alias("slug"),
                        F.explode(F.from_json(F.col("body"), EPIC_PRODUCT_JSON)["pages"]).alias("p"))
    offer = F.col("p.offer.id")
    return (pages.filter(offer.isNotNull() & (offer != ""))
            .select("slug", offer.alias("app_id")).distinct()
            .select("slug", "app_id", F.concat(F.lit(prefix), F.col("slug")).alias("url"),
                    F.col("slug").alias("title")))


EPIC_OFFER_JSON = ArrayType(StructType([_f("data", StructType([_f("Catalog", StructType([
    _f("catalogOffer", StructType([
        _f("id", StringType()), _f("description", StringType()),
        _f("publisherName", StringType()), _f("releaseDate", StringType()),
        _f("effectiveDate", StringType()),
        _f("customAttributes", ArrayType(StructType([_f("key", StringType()),
                                                     _f("value", StringType())]))),
        _f("price", StructType([_f("totalPrice", StructType([
            _f("discountPrice", LongType()), _f("currencyCode", StringType())]))])),
        _f("tags", ArrayType(StructType([_f("name", StringType())]))),
        _f("keyImages", ArrayType(StructType([_f("url", StringType())]))),
    ]))]))]))]))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def epic_details(captures: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Release fields of each latest Epic offer response; a default record when unusable."""
    # Parsed once for all fields, as in steam_details.
    docs = latest_of(captures, "epic", "detail").withColumn(
        "_offer", F.get(F.from_json(F.col("body"), EPIC_OFFER_JSON), 0)["data"]["Catalog"]["catalogOffer"])
    offer = F.col("_offer")
    ok = offer.isNotNull()
    error = F.when(ok, F.lit(None)).when(
        failed(F.col("status"), F.col("error")), F.coalesce(F.col("error"), F.lit("request failed"))
    ).otherwise(F.lit("offer missing"))
    devs = F.filter(F.coalesce(offer["customAttributes"], F.array()),
                    lambda a: a["key"] == "developerName")
    last_dev = F.get(devs, F.size(devs) - 1)["value"]
    price = offer["price"]["totalPrice"]["discountPrice"]
    tags = F.filter(F.transform(F.coalesce(offer["tags"], F.array()), lambda t: t["name"]),
                    lambda n: n.isNotNull() & (n != ""))
    return docs.select(
        F.col("key").alias("app_id"), error.alias("error"),
        F.when(ok, F.when(_nonempty(offer["publisherName"]).isNotNull(),
                          F.array(offer["publisherName"])).otherwise(empty_list()))
        .otherwise(empty_list()).alias("publishers"),
        F.when(ok, F.when(_nonempty(last_dev).isNotNull(), F.array(last_dev)).otherwise(empty_list()))
        .otherwise(empty_list()).alias("developers"),
        F.when(ok, F.coalesce(offer["description"], F.lit(""))).otherwise(F.lit("")).alias("description"),
        null_requirements().alias("requirements"),
        F.when(ok, F.coalesce(price == 0, F.lit(False))).otherwise(F.lit(True)).alias("is_free"),
        F.when(ok, F.coalesce(price, F.lit(0))).otherwise(F.lit(0)).cast("long").alias("price"),
        F.when(ok, F.coalesce(offer["price"]["totalPrice"]["currencyCode"], F.lit("USD")))
        .otherwise(F.lit("USD")).alias("currency"),
        F.when(ok, tags).otherwise(empty_list()).alias("genres"),
        F.when(ok, F.coalesce(F.get(offer["keyImages"], 0)["url"], F.lit(""))).otherwise(F.lit(""))
        .alias("image"),
        F.when(ok, F.coalesce(_nonempty(offer["releaseDate"]), _nonempty(offer["effectiveDate"]),
                              F.lit(""))).alias("release"),
        *(["fetched_at"] if with_fetched_at else []))


def epic_product_map(captures: DataFrame) -> DataFrame:
    """(map_key, pos, namespace, slug) of every entry of the latest product-map documents."""
    docs = latest_of(captures, "epic", "product_map").filter(~failed(F.col("status"), F.col("error")))
    return docs.select(F.col("key").alias("map_key"), F.posexplode(
        F.from_json(F.col("body"), MapType(StringType(), StringType()))).alias("pos", "namespace", "slug"))


def epic_namespace(listings: DataFrame, product_map: DataFrame) -> DataFrame:
    """Each listing's namespace: the first entry (smallest map key, then object order) naming its slug."""
    first = (product_map.filter(F.col("slug").isNotNull())
             .groupBy("slug").agg(F.min(F.struct("map_key", "pos", "namespace")).alias("m"))
             .select(F.col("slug").alias("_slug"), F.col("m.namespace").alias("namespace")))
    keyed = listings.withColumn("_slug", F.substring_index(F.col("url"), "/", -1))
    return (keyed.join(first, "_slug", "left")
            .select("slug", "app_id", F.coalesce("namespace", F.lit("")).alias("namespace")))


# ---------------------------------------------------------------------------
# New listings across stores

def new_listings(captures: DataFrame, known: DataFrame) -> DataFrame:
    """Listing rows of all three stores whose app id (exact text) is not in the lake for that store."""
    steam = steam_listings(captures).filter(F.col("app_id").isNotNull() & (F.col("app_id") != "")) \
        .select(F.lit("steam").alias("store_name"), "key", "pos", "url", "app_id")
    gog = gog_listings(captures).filter(F.col("url").isNotNull() & (F.col("url") != "")) \
        .select(F.lit("gog").alias("store_name"), "key", "pos", "url", "app_id")
    epic = epic_listings(captures).filter(F.col("app_id").isNotNull() & (F.col("app_id") != "")) \
        .select(F.lit("epic").alias("store_name"), F.col("slug").alias("key"),
                F.lit(None).cast("int").alias("pos"), "url", "app_id")
    rows = steam.unionByName(gog).unionByName(epic)
    return rows.join(known.select("store_name", "app_id"), ["store_name", "app_id"], "left_anti") \
        .select("store_name", "key", "pos", "url", "app_id")

