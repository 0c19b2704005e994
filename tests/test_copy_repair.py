"""Differences between a table and its copy, and the mended copy."""

from vantage.plans.copy_repair import find_differences, repair_copy, rows_around_differences


def test_repair_finds_all_differences_and_mends_them(spark):
    schema = "id bigint, a string, b string"
    rows = {i: (i, f"a{i}", None if i % 3 else "b") for i in range(-50, 3000)}
    drifted = dict(rows)
    del drifted[-50], drifted[700]
    drifted[5] = (5, None, "a5")  # the same values, in other columns
    drifted[2000] = (2000, "a2000 ", None)
    drifted[10**15] = (10**15, "x", "y")
    source, copy = (spark.createDataFrame(list(side.values()), schema) for side in (rows, drifted))
    differences, mended = repair_copy(source, copy, "id")
    assert {r[0]: (r[1], r[2]) for r in differences.collect()} == {
        -50: ("missing", None),
        700: ("missing", None),
        5: ("changed", ["a", "b"]),
        2000: ("changed", ["a"]),
        10**15: ("extra", None),
    }
    assert sorted(mended.collect(), key=str) == sorted(source.collect(), key=str)
    assert find_differences(source, mended, "id").count() == 0
    assert rows_around_differences(source, copy, "id")[0].count() <= 4 * 16
