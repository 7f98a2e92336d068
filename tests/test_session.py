"""Tests that user-supplied Spark config takes precedence over the library's defaults."""

from tickflow.session import build_session, unless_set

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_defaults_do_not_override_startup_config(spark):
    assert build_session().conf.get(TIME_ZONE_KEY) == "America/St_Johns"


def test_temporary_config_applies_only_to_unset_keys_and_is_reverted(spark):
    with unless_set(
        spark, {TIME_ZONE_KEY: "UTC", "spark.sql.files.maxRecordsPerFile": "7"}
    ):
        assert spark.conf.get(TIME_ZONE_KEY) == "America/St_Johns"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
