"""Tests that the shortlist of largest value gaps prunes non-candidate facts before sorting."""

from pyspark.sql.functions import desc

from pitchledger.operators import valuation
from pitchledger.operators.grouping import top_per_group


def test_largest_gaps_prunes_before_sorting_and_stays_exact(spark, monkeypatch):
    scored = spark.range(30_010).selectExpr(
        "id AS player_id",
        "1L AS club_id",
        "if(id < 30000, id % 3, nullif(id % 2, 0) + 3) AS season_id",
        "if(id % 7 = 0, NULL, double(pmod(hash(id), 200) - if(id % 3 = 2, 200, 100))) AS value_gap_eur",
    )
    sort_inputs = []
    monkeypatch.setattr(
        valuation,
        "top_per_group",
        lambda *args: sort_inputs.append(args[0]) or top_per_group(*args),
    )
    expected = top_per_group(
        scored, ["season_id"], [desc("value_gap_eur"), "player_id"], 5
    )
    actual = valuation.largest_gaps(scored, 5).collect()
    assert (
        sorted(actual) == sorted(expected.filter("value_gap_eur > 0").collect())
        and len(actual) >= 10
    )
    assert sum(df.count() for df in sort_inputs) < 3000
