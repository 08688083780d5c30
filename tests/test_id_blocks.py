"""Tests for broadcast joins that pack adjacent IDs into blocks."""

import pytest

from salesmill.operators import id_blocks
from tests.comparison import assert_same_rows, physical_plan

IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 10**12, 2**63 - 1, None]
MEMBERS_SCHEMA = "id bigint, code int"


def test_packed_join_matches_regular_join_for_boundary_ids(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    df = spark.createDataFrame([(key,) for key in [*IDS, *IDS, 2, 1000]], "id bigint")
    lookup_df = spark.createDataFrame(
        [(key, code) for code, key in enumerate(IDS)], MEMBERS_SCHEMA
    )
    joined = id_blocks.broadcast_join_packed(df, lookup_df)
    assert "hashpartitioning(id#" not in physical_plan(joined)
    assert_same_rows(joined, df.join(lookup_df, "id"))


@pytest.mark.parametrize(
    "members", [[(1, 5), (1, 5)], [(1, None)], [(n * 64, n) for n in range(10)]]
)
def test_packed_join_returns_none_for_duplicate_keys_null_values_or_sparse_ids(
    spark, monkeypatch, members
):
    monkeypatch.setattr(id_blocks, "MAX_PACKED_BYTES", 1000)
    assert (
        id_blocks.broadcast_join_packed(
            spark.range(3), spark.createDataFrame(members, MEMBERS_SCHEMA)
        )
        is None
    )
