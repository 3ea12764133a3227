import pytest

from tessera.plans import eventlog as plans
from tests.oracle import assert_same

NAMES = ["event_log_clean", "log_summary", "activity_frequencies", "start_end_activities", "case_stats",
         "time_since_case_start", "longest_cases", "event_distribution", "variants", "top_variant_cases",
         "filter_by_endpoints", "handover_network", "subcontracting_network", "directly_follows",
         "alpha_footprint", "resource_outcomes", "decision_point_table"]


@pytest.mark.parametrize("name", NAMES)
def test_event_log_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(plans, name)(spark, sf001), duck, getattr(plans, name.upper() + "_SQL"))


def test_resource_roles_cover_activities(spark, sf001):
    rows = plans.resource_roles(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["role"] <= r["activity"]
