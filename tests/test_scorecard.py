import pytest

from milkrun.plans import scorecard


def test_scorecard_columns(spark, sf001):
    df = scorecard.annual_scorecard_job(spark, sf001)
    assert df.columns[:2] == ["year", "platform_id"]
    assert dict(df.dtypes)["year"] == "int"
    assert len(df.columns) == 12
