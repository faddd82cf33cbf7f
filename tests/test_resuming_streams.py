"""The registered stream jobs continue where they stopped."""

from creditrisk.streaming.applications import score_applications_stream, validate_applications_stream


def test_second_call_adds_nothing_twice(spark, sf_small):
    for job in (score_applications_stream, validate_applications_stream):
        first = job(spark, sf_small).count()
        assert first and job(spark, sf_small).count() == first
