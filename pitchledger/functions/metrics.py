"""The 14 player metrics, as Spark SQL expressions over fact table columns.

All arithmetic is in doubles and the order of operations matters: ``goals * 90 / minutes`` rounds differently
from ``goals / minutes * 90``. Nulls propagate, except where a metric defines a fallback for its divisor.
"""

from __future__ import annotations


def round_two_decimals(value: str) -> str:
    """Scale by 100, round half to even and scale back. ``round`` and ``bround`` both differ from this on ties."""
    return f"(rint(({value}) * 100) / 100)"


def share_pct(part: str, total: str) -> str:
    """Express ``part`` as a rounded percentage of the integer ``total``. A null or non-positive total counts as 1."""
    return round_two_decimals(f"{part} / greatest({total}, 1) * 100")


def _rounded_ratio(numerator: str, denominator: str, fallback: str) -> str:
    return f"if({denominator} > 0, try_cast(rint({numerator} / {denominator}) AS BIGINT), {fallback})"


def _zero_unless_played(value: str) -> str:
    return f"if(minutes_played = 0, 0, {value})"


_CONTRIBUTIONS = "(double(goals) + assists)"
_CARD_POINTS = "(yellow_cards + 2 * double(red_cards))"
_MATCHES = "double(if(appearances = 0, 1, appearances))"
_MINUTES_SHARE = f"minutes_played / ({_MATCHES} * 90) * 100"
_SALARY = "coalesce(salary_eur, 0)"
_ASSUMED_AGE = 25

# Listed in evaluation order: a formula may reference earlier metrics.
FORMULAS = {
    "goals_per_90": _zero_unless_played(
        round_two_decimals("goals / minutes_played * 90")
    ),
    "assists_per_90": _zero_unless_played(
        round_two_decimals("assists / minutes_played * 90")
    ),
    "output_per_90": round_two_decimals("goals_per_90 + assists_per_90"),
    "minutes_per_card": _rounded_ratio(
        "minutes_played", _CARD_POINTS, fallback="minutes_played"
    ),
    # Stoppage and extra time can push a match past 90 minutes. `least` would turn a null share into the cap.
    "minutes_share_pct": _zero_unless_played(
        f"if({_MINUTES_SHARE} > 100, 100, {round_two_decimals(_MINUTES_SHARE)})"
    ),
    "minutes_per_goal_conceded": _rounded_ratio(
        "minutes_played", "goals_conceded", fallback="minutes_played"
    ),
    "clean_sheet_pct": _zero_unless_played(
        round_two_decimals(f"clean_sheets / {_MATCHES} * 100")
    ),
    "value_per_contribution_eur": _rounded_ratio(
        "market_value_eur", _CONTRIBUTIONS, fallback="0"
    ),
    "salary_per_contribution_eur": _rounded_ratio(
        _SALARY, _CONTRIBUTIONS, fallback="0"
    ),
    "value_m_per_output": f"if(output_per_90 > 0, {round_two_decimals('market_value_eur / 1000000 / output_per_90')}, 0)",
    "salary_per_minute_eur": f"if(minutes_played > 0, {round_two_decimals(f'{_SALARY} / minutes_played')}, {_SALARY})",
    "club_output_share_pct": share_pct(_CONTRIBUTIONS, "club_output"),
    "value_per_age_year_eur": f"try_cast(rint(market_value_eur / if(age > 0, age, {_ASSUMED_AGE})) AS BIGINT)",
    "injuries_per_10_apps": round_two_decimals(f"injuries / {_MATCHES} * 10"),
}
METRICS = tuple(FORMULAS)
# Metrics that can be computed from a single fact row.
ROW_METRICS = tuple(name for name in METRICS if name != "club_output_share_pct")

# Goals plus assists for totals and rankings, where a null count should be treated as 0 instead of propagating.
KNOWN_CONTRIBUTIONS = "(coalesce(goals, 0) + coalesce(assists, 0))"
