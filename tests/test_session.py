import pytest
from pyspark.sql import SparkSession
from tarnwell.errors import InvalidSetting
from tarnwell.session import bind_to_session, clone_session
from tarnwell.sources.scratch import collect_bounded
from tests.settings import session_setting

CONFIG_KEY = "spark.tarnwell.example"


def test_cloned_session_config_is_isolated(spark):
    clone = clone_session(spark, {CONFIG_KEY: "1", "spark.sql.caseSensitive": "true"})
    assert bind_to_session(spark.sql("SELECT 1 AS a, 2 AS A"), clone).select(
        "A"
    ).collect() == [(2,)]
    assert clone.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert (
        spark.conf.get(CONFIG_KEY, None) is None
        and SparkSession.getActiveSession().conf.get(CONFIG_KEY, None) is None
    )


def test_cloned_session_is_cached_until_parent_config_changes(spark):
    clone = clone_session(spark, {CONFIG_KEY: "1"})
    assert clone_session(spark, {CONFIG_KEY: "1"}) is clone
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            clone_session(spark, {CONFIG_KEY: "1"}).conf.get(
                "spark.sql.shuffle.partitions"
            )
            == "3"
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(InvalidSetting):
        collect_bounded(spark.range(4), 3, "rows")
