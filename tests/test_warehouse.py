import pytest
from pyspark.errors import PySparkException

from tests.support import rows
from tillwise.sources import warehouse as warehouses
from tillwise.sources.scratch import create_literal_df, materialize
from tillwise.sources.warehouse import ConcurrentModificationError, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables [1]"))


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    original_df = warehouse.publish("t", spark.range(2))
    warehouse.publish("t", spark.range(5, 6))
    assert (rows(original_df), rows(warehouse.read("t"))) == ([(0,), (1,)], [(5,)])


def test_failed_transaction_rolls_back_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "unrelated.txt").write_text("not ours")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("t", spark.range(1))
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("t", spark.range(7))
        transaction.replace("u", spark.range(1).selectExpr("1 / id AS broken"))
    assert warehouse.snapshot().table_names == ["t"] and rows(warehouse.read("t")) == [
        (0,)
    ]
    assert sorted(entry.name[:2] for entry in (tmp_path / "t").iterdir()) == [
        "un",
        "v1",
    ]


@pytest.mark.parametrize("stored", [3, 20_000])
def test_upsert_keeps_latest_values_and_rewrites_only_small_tables(
    spark, warehouse, monkeypatch, stored
):
    monkeypatch.setattr(warehouses, "MAX_FOLDERS", 3)
    expected = dict.fromkeys(range(stored), -1)
    original_df = warehouse.publish(
        "t", create_literal_df(spark, expected.items(), "k int, v int")
    )
    for step, keys in enumerate([[2, -4], [2, 1], [-5], [0, -4]]):
        changes = dict.fromkeys(keys, step)
        with warehouse.transaction() as transaction:
            transaction.upsert(
                "t", create_literal_df(spark, changes.items(), "k int, v int"), ["k"]
            )
        expected |= changes
        assert rows(warehouse.read("t")) == sorted(expected.items())
    files = set(warehouse.read("t").inputFiles())
    assert len({path.rpartition("/")[0] for path in files}) <= 3
    assert files.issuperset(original_df.inputFiles()) == (stored > 3)


def test_compaction_preserves_appended_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "MAX_FOLDERS", 3)
    warehouse.publish("t", spark.range(20_000, numPartitions=1))
    with warehouse.transaction() as transaction:
        for _ in range(4):
            transaction.append("t", spark.range(2, numPartitions=1))
    assert (
        warehouse.read("t").count() == 20_008
        and len(warehouse.superseded_folders()) == 3
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(1))
        warehouse.publish("b", spark.range(2))
    with pytest.raises(
        ConcurrentModificationError
    ), warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(3))
        warehouse.publish("a", spark.range(4))
    assert [warehouse.read(name).count() for name in "ab"] == [4, 2]


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: str(tmp_path)
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_materialize_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    df = spark.range(3)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(df)
