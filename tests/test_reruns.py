"""Store ingests land nothing twice, reject failed details, and outboxes keep every match."""

from __future__ import annotations

import pytest

from releasewatch.operators.extract import steam_details
from releasewatch.plans import ingest
from releasewatch.sources.tables import CatalogStore


@pytest.mark.parametrize("job", [ingest.steam_ingest, ingest.gog_ingest, ingest.epic_backfill])
def test_second_run_into_the_same_lake_lands_nothing(spark, sf001, scratch, job):
    assert job(spark, sf001, lake=scratch + "/lake").count() > 0
    assert job(spark, sf001, lake=scratch + "/lake").count() == 0


def test_failed_request_without_error_text_has_no_details(spark):
    # Made up for the test: a transport failure that left neither status nor text.
    row = [("steam", "detail", "1", "u", None, None, None)]
    captures = spark.createDataFrame(row, "store_name string, kind string, key string, url string, status int, "
                                          "error string, body string").selectExpr("*", "current_timestamp() AS fetched_at")
    found = steam_details(captures).first()
    assert found.error is None and found.publishers is None and found.is_free is None


def test_missing_catalog_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        CatalogStore(spark, f"{scratch}/nowhere", f"{scratch}/new").read("game").count()
