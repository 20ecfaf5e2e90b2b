"""Hand-written synthetic payloads and their expected staging rows. Some payloads are intentionally malformed."""

import json
from datetime import UTC, date, datetime

FIRST_RUN = datetime(2025, 5, 5, 2, tzinfo=UTC)
SECOND_RUN = datetime(2025, 5, 6, 2, tzinfo=UTC)
RATE_COLUMNS = ("base_currency", "end_date", "eur_rate", "gbp_rate", "inr_rate")


def may_date(day: int) -> date:
    return date(2025, 5, day)


def make_payload(rates_by_day: dict[int | str, object], **header: object) -> str:
    """Build a JSON payload, treating integer keys as days of May 2025."""
    quotes = {
        str(may_date(day)) if isinstance(day, int) else day: rates
        for day, rates in rates_by_day.items()
    }
    return json.dumps({**header, "quotes": quotes})


FILES = {
    "a plain": make_payload(
        {
            1: {"USDEUR": 0.875, "USDGBP": 0.75, "USDINR": 84.5},
            2: {"USDEUR": 0.5, "USDGBP": 0.625, "USDINR": 84.0},
        },
        source="USD",
        timestamp=1746230400,
    ),
    "b revised": make_payload(
        {2: {"USDEUR": 0.9375, "USDGBP": "n/a"}},
        source="USD",
        timestamp="2025-05-04T00:00:00Z",
    ),
    "c without time": make_payload({1: {"USDEUR": 9.0}}, source="USD"),
    "d loose spelling": make_payload(
        {1: {"chfeur": "1.0625", "GBP": 0.90625, "CHFINR": 102}, 2: 7}, base="chf"
    ),
    "e bad entries": make_payload(
        {
            3: {"USDEUR": 0.8125, "USDGBP": True, "USDINR": None},
            "2025-02-30": {"USDEUR": 1.0},
            4: {"USDJPY": 144.0},
        }
    ),
    "f other field": '{"base": "USD", "rates": {"2025-05-05": {"EUR": 0.875}}}',
    "g broken": "{not json",
    "h tied": make_payload({1: {"CADEUR": 0.625}}, source="CAD"),
    "i tied": make_payload({1: {"CADEUR": 0.5}}, source="CAD"),
}
EXPECTED_STAGED_ROWS = [
    ("CAD", may_date(1), 0.5, None, None),
    ("CHF", may_date(1), 1.0625, 0.90625, 102.0),
    ("USD", may_date(1), 0.875, 0.75, 84.5),
    ("USD", may_date(2), 0.9375, 0.625, 84.0),
    ("USD", may_date(3), 0.8125, None, None),
    ("USD", may_date(4), None, None, None),
]

LATER_FILES = {
    "j": make_payload(
        {2: {"USDEUR": 2.0}, 3: {"USDGBP": 0.5}, 5: {"USDEUR": 1.0}},
        source="USD",
        timestamp=1746489600,
    ),
    "k": make_payload({2: {"CHFEUR": 1.125}}, source="CHF", timestamp=1746489600),
}
# The cutoff is 3 May, so both late-arriving corrections for 2 May are ignored.
EXPECTED_MERGED_ROWS = [
    *EXPECTED_STAGED_ROWS[:4],
    ("USD", may_date(3), 0.8125, 0.5, None),
    EXPECTED_STAGED_ROWS[5],
    ("USD", may_date(5), 1.0, None, None),
]
