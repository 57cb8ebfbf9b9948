import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.samples import EDGE_CASE_ROWS, as_table, generate_text, write_corpus
from tests.support import assert_same_rows, configured
from tillwise.llm import jobs, sharding
from tillwise.llm.sharding import Shards, reshard
from tillwise.llm.transfers import plan_min_cost_transfers


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_sizes(rows) -> Counter:
    return sum((Counter({row.shard: row.size}) for row in rows), Counter())


@pytest.mark.parametrize("seed", range(40))
def test_transfer_plan_matches_brute_force_minimum_cost(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.multinomial(6, [1 / 4] * 4)
    capacities = rng.multinomial(7, [1 / 4] * 4)
    costs = rng.integers(0, 6, (4, 4))
    size_by_shard = dict(enumerate(sizes.tolist()))
    transfers = plan_min_cost_transfers(
        size_by_shard, capacities, lambda src, _: costs[src]
    )
    flow = np.zeros((4, 4), int)
    flow[tuple(zip(*transfers))] = list(transfers.values())
    assert (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= capacities).all()
    placements = np.array(list(permutations(np.repeat(range(4), capacities), 6)))
    assert (flow * costs).sum() == costs[np.repeat(range(4), sizes), placements].sum(
        axis=1
    ).min()


def test_transfer_plan_moves_only_excess_bytes():
    transfers = plan_min_cost_transfers({0: 70, 1: 10, 2: 20}, [50, 50])
    assert transfers == {(0, 0): 50, (0, 1): 20, (1, 1): 10, (2, 1): 20}
    with pytest.raises(ValueError, match="cannot hold"):
        plan_min_cost_transfers({0: 2}, [1])


def test_reshard_minimizes_data_movement_and_reuses_unchanged_files(
    spark, as_if_large, tmp_path
):
    rng = random.Random(10)
    corpus = [
        (doc_id, generate_text(rng.randint(0, 20), doc_id)) for doc_id in range(600)
    ]
    table_path = (
        f"{write_corpus(tmp_path / 'a b[1]%', corpus, files=3)}/documents.parquet"
    )
    old_shards = Shards.one_per_file(spark, table_path)
    old_rows = old_shards.rows().collect()
    for step, capacities in enumerate([[5, 2, 1, 2], [3, 2]]):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
            new_shards = reshard(old_shards, capacities, str(tmp_path / f"step {step}"))
        new_rows = new_shards.rows().collect()
        assert_contiguous_slots(new_rows)
        docs = sorted(row.document for row in new_rows)
        assert [document.asDict() for document in docs] == as_table(corpus).to_pylist()

        old_sizes, new_sizes, max_doc_size = (
            shard_sizes(old_rows),
            shard_sizes(new_rows),
            max(row.size for row in new_rows),
        )
        target_sizes = {
            n: new_sizes.total() * weight / sum(capacities)
            for n, weight in enumerate(capacities)
        }
        assert new_sizes == pytest.approx(target_sizes, abs=2 * max_doc_size)
        old_by_id = {row.document.doc_id: row for row in old_rows}
        unmoved = [
            row for row in new_rows if row.shard == old_by_id[row.document.doc_id].shard
        ]
        assert all(row.slot == old_by_id[row.document.doc_id].slot for row in unmoved)
        assert (
            shard_sizes(unmoved).total()
            >= sum(min(old_sizes[n], target_sizes[n]) for n in target_sizes)
            - max_doc_size
        )
        assert {file for file in old_shards.files if file.shard == 0} <= set(
            new_shards.files
        )
        old_shards, old_rows = new_shards, new_rows
    with pytest.raises(FileExistsError):
        reshard(old_shards, [1], str(tmp_path / "step 0"))


def test_edge_case_rows_are_assigned_exactly_once(spark, tmp_path):
    actual = jobs.balanced_shards(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_contiguous_slots(actual)
    assert all(0 <= row.shard < 40 and row.grown_shard is None for row in actual)


@pytest.mark.parametrize("limit", [sharding.MAX_BROADCAST_BYTES, 0])
def test_texts_are_shuffled_only_above_broadcast_threshold(
    spark, as_if_large, tmp_path, monkeypatch, limit
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        if "text" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_BYTES", limit)
    data_dir = write_corpus(tmp_path, [(doc_id, "text") for doc_id in range(12)])
    old_shards = Shards.one_per_file(spark, f"{data_dir}/documents.parquet")
    new_rows = reshard(old_shards, [1, 1, 1], str(tmp_path / "new")).rows().collect()
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [limit == 0]
    assert shard_sizes(new_rows) == {0: 80, 1: 80, 2: 80}
    assert_contiguous_slots(new_rows)


def test_empty_corpus_returns_no_shards(spark, empty_corpus):
    assert jobs.balanced_shards(spark, empty_corpus).collect() == []
