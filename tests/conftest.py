"""Shared Spark session and dataset fixtures."""

import json
import os

import pytest

from cartsift import schemas
from cartsift.operators import catalog, joins
from cartsift.operators.purchases import build_item_lookup
from cartsift.session import build_session, temporary_settings
from cartsift.vocabulary import default_taxonomy
from tests.awkward_data import write_edge_case_dataset, write_empty_dataset
from tests.support import PRODUCTS, make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Cluster nodes often have no UTF-8 locale, so results must not depend on one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        # Reduce compilation overhead, which dominates the runtime of thousands of tiny jobs.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to a dataset of realistic, dirty data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a dataset of edge cases."""
    return str(write_edge_case_dataset(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a dataset with no users, products or orders."""
    return str(write_empty_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def lookup(spark):
    """Build a lookup of five products, categorised with the default taxonomy."""
    releases_df = make_df(
        spark, [(1, json.dumps({"products": PRODUCTS}))], schemas.CATALOG_RELEASE_SCHEMA
    )
    return build_item_lookup(releases_df, default_taxonomy(spark))


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark, monkeypatch):
    """Run a test with defaults, then with broadcasting and partition coalescing disabled to simulate large tables."""
    settings = {}
    if request.param == "large":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(catalog, "MAX_SHIPPED_BYTES", -1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with temporary_settings(spark, settings):
        yield
