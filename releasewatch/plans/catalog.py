"""Raw-lake and catalog jobs: conforming, id normalisation, loading and constraint checks."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewatch.operators import catalog as cat
from releasewatch.operators import conform as conf
from releasewatch.operators import repair
from releasewatch.operators.history import ReleaseHistory
from releasewatch.plans.ingest import land_all, read_lake
from releasewatch.session import run_dir, staged
from releasewatch.sources.lake import ReleaseLake, partition_report
from releasewatch.sources.tables import CatalogStore, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_release")


def conform_games(spark: SparkSession, root: str) -> DataFrame:
    return conf.conform_games(_raw(spark, root))


def normalise_app_ids(spark: SparkSession, root: str) -> DataFrame:
    return conf.normalise_app_ids(_raw(spark, root))


def known_app_ids(spark: SparkSession, root: str) -> DataFrame:
    return conf.known_app_ids(_raw(spark, root))


def release_partitions(spark: SparkSession, root: str) -> DataFrame:
    return conf.release_partitions(_raw(spark, root))


def released_on_day(spark: SparkSession, root: str, day: date = date(2025, 8, 7)) -> DataFrame:
    return conf.released_on_day(_raw(spark, root), day)


def new_games(spark: SparkSession, root: str) -> DataFrame:
    return conf.new_games(_raw(spark, root), read_table(spark, root, "game"))


def store_union(spark: SparkSession, root: str) -> DataFrame:
    return conf.store_union(_raw(spark, root))


def dimension_growth(spark: SparkSession, root: str) -> DataFrame:
    dims = {d: read_table(spark, root, d) for d in ("genre", "publisher", "developer")}
    return cat.dimension_growth(_raw(spark, root), dims)


def catalog_quality_check(spark: SparkSession, root: str) -> DataFrame:
    return cat.constraint_violations(cat.catalog_tables(lambda n: read_table(spark, root, n)))


def catalog_load(spark: SparkSession, root: str, appends: str | None = None,
                 staging: str | None = None) -> DataFrame:
    """Fold ``raw_release`` into the catalog stored below ``root``.

    The stored tables are the read-only base; new names, games and bridge rows
    are appended below ``appends`` (default: a new folder in the shared
    working folder).  Returns the games this run inserted.
    """
    work = run_dir(spark, "catalog-load")
    store = CatalogStore(spark, root, appends or f"{work}/catalog")
    return cat.load_catalog(_raw(spark, root), store, staging or f"{work}/staging")


def catalog_from_captures(spark: SparkSession, root: str, lake: str | None = None,
                          appends: str | None = None) -> DataFrame:
    """From store documents to catalog games: land all new releases in ``lake``, then load the catalog from it.

    Returns the games this run inserted with their linked names.  A further run
    over the same lake and appends inserts nothing.
    """
    work = run_dir(spark, "catalog-from-captures")
    lake = lake or f"{work}/lake"
    land_all(spark, root, lake)
    store = CatalogStore(spark, root, appends or f"{work}/catalog")
    return cat.with_linked_names(cat.load_catalog(read_lake(spark, lake), store, f"{work}/staging"), store)


def catalog_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write a new snapshot of the game table with the latest raw values; returns the games that changed."""
    games = staged(cat.updated_games(_raw(spark, root), read_table(spark, root, "game")), "game-update")
    games.drop("changed").write.parquet(target or f"{run_dir(spark, 'catalog-update')}/game")
    return games.filter("changed").drop("changed")


def catalog_name_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write name and link tables without repeated spellings; returns what became of each name."""
    target = target or f"{run_dir(spark, 'name-merge')}/catalog"
    report, changed = cat.merged_names(cat.catalog_tables(lambda n: read_table(spark, root, n)))
    for name, rows in changed.items():
        rows.write.parquet(f"{target}/{name}")
    return report


def catalog_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all nine catalog tables as new snapshots that meet the source database's constraints.

    They go below ``target``/catalog, and rows taken out below
    ``target``/quarantine with the reason.  Returns each row taken out or moved.
    """
    target = target or run_dir(spark, "catalog-repair")
    report = []
    for name, rows in repair.repaired_catalog(cat.catalog_tables(lambda n: read_table(spark, root, n))).items():
        marked = staged(rows, f"repair-{name}")
        stays = F.col("reason").isNull() | (F.col("reason") == "moved")
        marked.filter(stays).drop("reason").write.parquet(f"{target}/catalog/{name}")
        marked.filter(~stays).write.parquet(f"{target}/quarantine/{name}")
        report.append(marked.filter("reason is not null").select(
            F.lit(name).alias("table_name"), F.col(marked.columns[0]).alias("id"), "reason"))
    return reduce(DataFrame.unionByName, report)


def catalog_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bring the release history below ``path`` up to date with all raw releases; returns every version."""
    releases = ReleaseHistory(spark, path or run_dir(spark, "release-history"))
    releases.update(_raw(spark, root))
    return releases.read()


def lake_compaction(spark: SparkSession, root: str, path: str | None = None, runs: int = 4) -> DataFrame:
    """Land all raw releases in ``runs`` appends, oldest captures first, then merge the lake's small files.

    Returns the rows, apps and data files of each partition.
    """
    lake = ReleaseLake(spark, path or run_dir(spark, "release-lake"))
    raw = _raw(spark, root)
    bounds = raw.select(F.percentile_approx(F.unix_micros("fetched_at"), [n / runs for n in range(1, runs)])).first()[0] or []
    turn = sum((F.unix_micros("fetched_at") > bound).cast("int") for bound in bounds) if bounds else F.lit(0)
    for run in range(runs):
        lake.append(raw.filter(turn == run))
    before = staged(lake.files(), "lake-files")
    lake.merge_files()
    return partition_report(before, lake)


def catalog_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the stored catalog and return a manifest of rows and violations per table.

    With a JDBC URL in ``spark.releasewatch.export.url`` (user and password in
    ``spark.releasewatch.export.user`` / ``.password``) the tables go to that
    database; otherwise they are written as Parquet below ``target`` (default:
    a new folder in the shared working folder).
    """
    from releasewatch.operators import export
    tables = cat.catalog_tables(lambda n: read_table(spark, root, n))
    url = spark.conf.get("spark.releasewatch.export.url", None)
    if url:
        props = {"user": spark.conf.get("spark.releasewatch.export.user", ""),
                 "password": spark.conf.get("spark.releasewatch.export.password", "")}
        export.export_jdbc(tables, url, props)
    else:
        export.export_parquet(tables, target or f"{run_dir(spark, 'catalog-export')}/catalog")
    return export.export_manifest(tables)
