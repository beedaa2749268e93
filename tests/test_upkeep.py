"""Incremental updates to the training table process only changed rows and match a full rebuild."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadoff.features import upkeep
from leadoff.operators.rolling import (
    IS_AFFECTED,
    preceding_frame,
    rolling,
    select_rows_to_recompute,
)
from leadoff.plans.publishing import delivery_to_training_run
from leadoff.sources import merged
from leadoff.sources.merged import MergedTable
from leadoff.sources.schemas import PITCHER_SEASONS, PITCHES, PLAYERS
from leadoff.sources.tables import create_small_dataframe
from tests.support import values


def get_change_kinds(result) -> set[str]:
    return set(result["change_kind"].to_pylist())


def test_incremental_rolling_aggregation_matches_full_recompute(spark):
    def create_df(rows: dict):
        columns = dict.fromkeys(["key", "at", "x"], "int")
        return create_small_dataframe(
            spark, [(*row_key, x) for row_key, x in rows.items()], columns
        )

    def compute_rolling_sums(df) -> dict:
        sums = rolling(
            df, ["key"], ["at"], {preceding_frame(3): {"sum": F.sum("x")}}
        ).collect()
        return {(r.key, r.at): r.sum for r in sums if r.asDict().get(IS_AFFECTED, True)}

    rng = random.Random(4)
    before = {
        (key, at): rng.randrange(99)
        for key in (None, 1, 2, 3)
        for at in range(0, 80, 2)
    }
    after = {**before, (None, 31): 5, (1, 0): -1, (2, 44): -1, (4, 0): 1}
    del after[2, 40]
    changed_df = upkeep.symmetric_difference(create_df(before), create_df(after))
    recomputed = compute_rolling_sums(
        select_rows_to_recompute(create_df(after), changed_df, ["key"], ["at"], 3)
    )
    existing = {
        row_key: total
        for row_key, total in compute_rolling_sums(create_df(before)).items()
        if row_key in after
    }
    assert (
        existing | recomputed == compute_rolling_sums(create_df(after))
        and len(recomputed) == 4 + 4 + 5 + 1
    )


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_merged_table_returns_keys_changed_since_each_version(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(merged, "_LISTED_KEYS", listed_keys)
    columns = {"id": "int", "side": "string", "x": "int"}
    table = MergedTable(spark, str(tmp_path), columns, F.col("id"), logs_keys=True)
    table.upsert(
        create_small_dataframe(spark, [(n, None, 0) for n in range(5)], columns),
        ["id", "side"],
    )
    table.upsert(create_small_dataframe(spark, [(1, None, 7)], columns), ["id", "side"])
    table.replace(
        create_small_dataframe(spark, [(3,)], {"id": "int"}),
        create_small_dataframe(spark, [], columns),
    )
    changed_ids = [
        [key for (key,) in values(table.changed_keys(["id"], version), "id")]
        for version in range(4)
    ]
    assert changed_ids == [[0, 1, 2, 3, 4], [1, 3], [3], []]
    assert table.read_matching(table.changed_keys(["id"], 1)).collect() == [
        (1, None, 7)
    ]
