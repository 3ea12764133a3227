import pytest

from tessera.plans import battles as plans
from tests.oracle import assert_same

NAMES = ["underdog_wins", "attack_units_leaderboard", "weak_attacker_wins", "trailing_battle_window",
         "last10_faction_units", "followed_by_all", "followed_by_next", "followed_by_disjoint",
         "first_followed_by_all", "followed_by_unless", "winning_streaks_until", "attack_defend_sequences",
         "falling_defender_streaks"]


@pytest.mark.parametrize("name", NAMES)
def test_battle_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(plans, name)(spark, sf001), duck, getattr(plans, name.upper() + "_SQL"))
