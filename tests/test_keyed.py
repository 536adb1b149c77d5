"""Test that lookup joins return the same rows whether or not the table can be broadcast."""

from __future__ import annotations

import pytest

from tapehouse.operators.keyed import LookupTable
from tests.builders import values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join_on_skewed_data(crowded, how):
    skewed_df = crowded.range(36_000).selectExpr(
        "if(id % 3 = 0, nullif(id % 9, 0), id) AS key", "id"
    )
    lookup_df = crowded.range(0, 40_000, 2).selectExpr(
        "id AS key", "string(-id) AS entry"
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.is_small
    assert values(lookup.attach(skewed_df, how)) == values(
        skewed_df.join(lookup_df, "key", how)
    )


def test_size_check_accounts_for_string_length(spark):
    assert LookupTable(
        spark.range(100).selectExpr("id", "'short' AS text"), ["id"]
    ).is_small
    long_strings_df = spark.range(100).selectExpr(
        "id", "repeat(string(id), 500000) AS text"
    )
    assert not LookupTable(long_strings_df, ["id"]).is_small
