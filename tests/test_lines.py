"""Parsing delivered lines: good lines, every failure reason and its precedence."""

from datetime import datetime

from shardlearn.sources.lines import kept_lines, load_splits, parse_example_lines, quarantine_bad_lines, \
    read_example_lines

# Made-up file lines for the test, one per rule, with dirt of the kinds seen in delivered files.
CASES = [
    ("0.25,47.3,-0.01,1.8,892,-1.5,-0.2,-1", None, -1.0),
    ("1, 2 ,3,4,5,6,7,+1", None, 1.0),
    ("1,2,3,4,5,6,7,1.0,extra", None, 1.0),
    ("1,2,3,4,5,6,7,-1.0\r", None, -1.0),
    ("\t1,2,3,4,5,6,7,1 ", None, 1.0),
    ("1e3,.5,5.,-2E-2,0,0,0,1", None, 1.0),
    ("", "blank", None),
    ("  \r", "blank", None),
    ("1,2,3", "short", None),
    ("1,2,3,4,5,6,7", "short", None),
    ("1,,3,4,5,6,7,1", "empty_field", None),
    ("a,b,c,d,e,f,g,label", "not_numeric", None),
    ("1,2,3,4,5,6,7,−1", "not_numeric", None),
    ("1,2,3,4,5,6,١,1", "not_numeric", None),
    ("1,2,nan,4,5,6,7,1", "not_finite", None),
    ("1,2,-Infinity,4,5,6,7,1", "not_finite", None),
    ("1,2,1e999,4,5,6,7,1", "not_finite", None),
    ("1,2,3,4,5,6,7,0", "bad_label", None),
    ("1,2,3,4,5,6,7,2", "bad_label", None),
    ("1,2,3,4,5,6,7,NaN", "not_finite", None),
    (",,,,,,,", "empty_field", None),
]


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "line_uid long, file_path string, line_no long, line string, arrived_at timestamp")


def test_reasons_and_values(spark):
    t0 = datetime(2026, 1, 1)
    df = _lines(spark, [(i, "landing/train/a.csv", i, line, t0) for i, (line, _, _) in enumerate(CASES)])
    got = {r["line_uid"]: r for r in parse_example_lines(df).collect()}
    for i, (line, reason, label) in enumerate(CASES):
        r = got[i]
        assert r["reason"] == reason, line
        assert r["split"] == "train"
        if reason is None:
            assert r["label"] == label and len(r["features"]) == 7
        else:
            assert r["features"] is None and r["label"] is None
    assert list(got[5]["features"][:4]) == [1000.0, 0.5, 5.0, -0.02]


def test_repeated_delivery_and_row_order(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 5)
    rows = [
        (10, "landing/valid/b.csv", 0, "1,2,3,4,5,6,7,1", early),
        (11, "landing/valid/b.csv", 1, "x", early),
        (12, "landing/valid/b.csv", 2, "1,2,3,4,5,6,7,-1", early),
        (20, "landing/valid/b.csv", 0, "1,2,3,4,5,6,7,1", late),
        (21, "landing/valid/b.csv", 1, "x", late),
        (22, "landing/valid/b.csv", 2, "1,2,3,4,5,6,7,-1", late),
        (5, "landing/valid/a.csv", 0, "1,2,3,4,5,6,7,1", late),
        (7, "landing/train/a.csv", 0, "1,2,3,4,5,6,7,1", late),
    ]
    df = _lines(spark, rows)
    read = {r["line_uid"]: r["row_order"] for r in read_example_lines(df).collect()}
    assert read == {5: 0, 10: 1, 11: 2, 12: 3, 7: 0}
    loaded = {r["row_id"]: (r["split"], r["row_order"]) for r in load_splits(df).collect()}
    assert loaded == {5: ("valid", 0), 10: ("valid", 1), 12: ("valid", 2), 7: ("train", 0)}
    bad = quarantine_bad_lines(df).collect()
    assert [(r["line_uid"], r["reason"]) for r in bad] == [(11, "short")]


def test_kept_lines_is_independent_of_input_partitioning(spark):
    t0 = datetime(2026, 1, 1)
    rows = [(i, f"landing/test/f{i % 3}.csv", i // 3, f"{i},2,3,4,5,6,7,1", t0) for i in range(300)]
    a = sorted(tuple(r) for r in read_example_lines(_lines(spark, rows)).collect())
    b = sorted(tuple(r) for r in read_example_lines(_lines(spark, rows[::-1]).repartition(7)).collect())
    assert a == b
    assert kept_lines(_lines(spark, rows)).count() == 300
