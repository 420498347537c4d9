"""Test that unseen-key detection joins the few missing keys instead of all known keys."""

import pytest

from halfstar.operators.joins import flag_unseen
from halfstar.sources.scratch import materialize
from tests.support import create_df, get_query_plan


@pytest.mark.parametrize("null_is_value", [False, True])
@pytest.mark.parametrize("null_is_known", [False, True])
def test_flag_unseen_avoids_sort_merge_join_with_many_known_keys(
    spark, null_is_value, null_is_known
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20kb")
    user_id_expr = "nullif(id, 0)" if null_is_known else "id"
    known_df = materialize(
        session.range(50_000).selectExpr(f"{user_id_expr} AS user_id")
    )
    df = create_df(session, [(7,), (7,), (-1,), (-1,), (None,)], "user_id BIGINT")
    flagged_df = flag_unseen(df, known_df, ["user_id"], null_is_value)
    assert "SortMergeJoin" not in get_query_plan(flagged_df)
    null_is_unseen = not (null_is_value and null_is_known)
    expected = [(-1, True), (-1, True), (7, False), (7, False), (None, null_is_unseen)]
    assert sorted(map(tuple, flagged_df.collect()), key=str) == expected
