"""Repeating rows by a count, with hot rows split into chunks."""

from revlens.operators.expand import expand_counts
from revlens.plans import retail
from revlens.sources.schemas import RETAIL_TXNS


def test_expand_counts_matches_brute_force(spark):
    rows = [("a", 0), ("b", 1), ("c", 7), ("d", -2), ("e", 3), (None, 2)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = sorted((r["k"] or "", r["copy"]) for r in expand_counts(df, "n", chunk=3).collect())
    want = sorted((k or "", i) for k, n in rows for i in range(max(n, 0)))
    assert got == want


def test_hot_duplicate_row_gets_consecutive_ids(spark):
    # A made-up sales line repeated 25 times among a few distinct lines.
    hot = (43300, 5, 5001, 9, 3, "Hot Chips 150g", 2, 7.4)
    others = [(43301, 1, 1001, i, 4, "Other 170g", 1, 3.0) for i in range(5)]
    df = spark.createDataFrame([hot] * 25 + others + [others[0]], RETAIL_TXNS)
    ids = retail.assign_row_ids(df, chunk=4).collect()
    assert sorted(r["row_id"] for r in ids) == list(range(1, 32))
    hot_ids = sorted(r["row_id"] for r in ids if r["txn_id"] == 9)
    assert hot_ids == list(range(1, 26))
    dups = retail.duplicate_rows(df, chunk=4).collect()
    assert len(dups) == 25 and sum(1 for r in dups if r["txn_id"] == 9) == 24
