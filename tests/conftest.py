from __future__ import annotations

import os
import time
from functools import cache

import pytest
from pyspark.sql import SparkSession

from lurelens import limits
from lurelens.operators.model import TrafficModel
from lurelens.operators.windows import build_window_slices
from lurelens.plans.triage import TriageDesk
from lurelens.queries.logins import SALT_CONFIG_KEY
from lurelens.queries.site import Site
from lurelens.session import build_session
from lurelens.sources.models import ModelStore
from lurelens.sources.rules import default_rules
from tests import scenario
from tests.support import make_requests_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Yield a SparkSession in a non-UTC time zone, since results must not depend on the time zone."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.stage.maxConsecutiveAttempts": "20",
            SALT_CONFIG_KEY: "lurelens",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tight(spark) -> SparkSession:
    """Return a session with size limits low enough for small inputs to exercise the large-scale code paths."""
    session = spark.newSession()
    limit_overrides = {
        limits.LIST_REQUESTS: 20,
        limits.SLICE_ROWS: 20,
        limits.SALT_ROWS: 20,
        limits.TASK_ROWS: 150,
        limits.TINY_BYTES: 0,
        limits.BROADCAST_ROWS: 1,
        limits.BROADCAST_NUMBERS: 1,
        limits.BLOCK_VECTORS: 40,
        limits.MAX_CELLS: 6,
    }
    for limit, value in limit_overrides.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "tight"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shared_sites():
    """Cache Site instances so queries on one data directory share upstream stages instead of reparsing the log."""
    cached_site = cache(Site)
    with pytest.MonkeyPatch.context() as patch:
        for module in (
            "clustering",
            "clusters",
            "drift",
            "features",
            "scoring",
            "streams",
            "triage",
        ):
            patch.setattr(f"lurelens.queries.{module}.Site", cached_site)
        yield


@pytest.fixture(scope="session")
def models(spark, tmp_path_factory) -> ModelStore:
    """Return a model store containing the model trained on the small test scenario."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    slices = build_window_slices(make_requests_df(spark, scenario.TRAINING_LINES))
    store.publish(TrafficModel.from_labels(slices, scenario.labels(spark)))
    return store


@pytest.fixture(scope="session")
def desk(spark, models) -> TriageDesk:
    """Return a triage context for the small test scenario, with the default rules and no knowledge base."""
    cluster_notes_df = scenario.cluster_map(spark).selectExpr(
        "*", "'' AS kb_ids", "'' AS reference_text"
    )
    return TriageDesk(models.load(), default_rules(spark), cluster_notes_df)
