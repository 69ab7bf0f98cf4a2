"""Session helpers: scoped settings are restored and the shared folder is stable."""

from __future__ import annotations

from orderwash.session import conf_scope, shared_dir, work_path


def test_conf_scope_restores_set_and_unset_values(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with conf_scope(spark, {"spark.sql.shuffle.partitions": 3,
                            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before


def test_conf_scope_restores_after_an_error(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        with conf_scope(spark, {"spark.sql.shuffle.partitions": 5}):
            raise ValueError("boom")
    except ValueError:
        pass
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_shared_folder_is_stable(spark):
    assert shared_dir(spark) == shared_dir(spark)
    assert work_path(spark, "a", "b") == f"{shared_dir(spark)}/orderwash/a/b"
