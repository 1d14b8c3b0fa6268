"""Serialization of values in small scopes, where each list is shuffled as a single string."""

from itertools import permutations

from portalyard.operators import overlap
from tests.comparing import assert_rows

SET_KEY_SCHEMA = "scope string, name int"
SETS_SCHEMA = (
    f"{SET_KEY_SCHEMA}, set_id long, size long, needed long, is_target boolean"
)
LISTS_SCHEMA = f"{SET_KEY_SCHEMA}, part long, items array<string>, weights array<long>"


def run_overlap_join(spark, *value_lists):
    sets = [
        ("p", i, i, len(set(items) - {None}), 1, True)
        for i, items in enumerate(value_lists)
    ]
    lists = [
        ("p", i, 0, items, [1] * len(items)) for i, items in enumerate(value_lists)
    ]
    return overlap.scoped_overlap_join(
        spark.createDataFrame(sets, SETS_SCHEMA),
        spark.createDataFrame(lists, LISTS_SCHEMA),
        ["name"],
    )


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_separators_and_escapes_in_values_cause_no_false_matches(spark):
    value_lists = [
        ["a;b", "%"],
        ["a", "b", None],
        ["a%sb", "%p", ""],
        [None, "%", "a;b", ";"],
        ["%s", None, ""],
        [""],
        [],
    ]
    expected = [
        (probe, target, len(shared))
        for (probe, probe_items), (target, target_items) in permutations(
            enumerate(value_lists), 2
        )
        if (shared := set(probe_items) & set(target_items) - {None})
    ]
    assert_rows(
        run_overlap_join(spark, *value_lists).select("probe", "target", "n_shared"),
        expected,
    )


def test_shuffle_bytes_per_value_stay_close_to_string_length(spark):
    codes = [f"{n * 7919 % 65536:04x}" for n in range(60_000)]
    bytes_before = get_shuffle_write_bytes(spark)
    assert_rows(
        run_overlap_join(spark, codes, codes[:100]).select("probe", "n_shared"),
        [(0, 100), (1, 100)],
    )
    assert len(codes) < get_shuffle_write_bytes(spark) - bytes_before < 6 * len(codes)
