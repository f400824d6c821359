"""Acceptance scenarios for breach detection with two rules. Times are millisecond offsets from ORIGIN_MS."""

from surgewatch.operators.rules import Rule

ORIGIN_MS = 1_559_046_767_000
RULES = [
    Rule("TH001", ["EOI1", "EOI2"], [(5, 5_000), (10, 10_000), (15, 20_000)]),
    Rule("TH002", ["EOI3", "EOI4", "EOI5"], [(2, 5_000), (10, 10_000), (15, 20_000)]),
]

_LEVEL_0 = ("TH001", 0, 5, 0, 4000)
_LEVEL_1 = ("TH001", 1, 10, 0, 9000)
_LEVEL_2 = ("TH001", 2, 15, 0, 13000)

# Input events in arrival order as source@offset, and expected alerts as (rule, level, count, start, end).
SCENARIOS = {
    "higher levels need level 0": (
        "EOI1@0 EOI2@1000 EOI1@2000 EOI2@4000 EOI6@5000 EOI2@6000 EOI1@7000 EOI2@8000 EOI6@9000 EOI6@9100 "
        "EOI6@10000 EOI1@11000 EOI6@12000 EOI2@13000 EOI1@15000 EOI1@16000 EOI2@17000 EOI2@19000 EOI1@20500 "
        "EOI2@21500",
        [],
    ),
    "all levels": (
        "EOI1@0 EOI2@1000 EOI1@2000 EOI2@3000 EOI2@4000 EOI1@5000 EOI2@6000 EOI1@7000 EOI6@0 EOI2@8000 EOI1@9000 "
        "EOI2@9100 EOI2@10000 EOI1@11000 EOI2@12000 EOI2@13000 EOI1@15000 EOI1@16000 EOI2@17000 EOI2@19000 "
        "EOI1@20500 EOI2@21500 EOI6@21600",
        [_LEVEL_0, _LEVEL_1, _LEVEL_2],
    ),
    "skipped level": (
        "EOI1@0 EOI2@1000 EOI1@2000 EOI2@3000 EOI2@4000 EOI1@5000 EOI2@6000 EOI1@7000 EOI6@0 EOI2@8000 EOI1@11000 "
        "EOI2@11100 EOI2@11200 EOI1@11300 EOI2@12000 EOI2@13000 EOI1@15000 EOI1@16000 EOI2@17000 EOI2@19000 "
        "EOI1@20500 EOI2@21500",
        [_LEVEL_0, _LEVEL_2],
    ),
    "two rules": (
        "EOI1@0 EOI2@1000 EOI1@2000 EOI2@3000 EOI2@4000 EOI6@0 EOI1@5000 EOI2@6000 EOI1@7000 EOI2@8000 EOI1@11000 "
        "EOI2@11100 EOI2@11200 EOI1@11300 EOI2@12000 EOI2@21000 EOI3@22000 EOI4@23000 EOI5@24000 EOI3@25000 "
        "EOI4@26100 EOI5@27200 EOI4@28300 EOI5@29400 EOI4@30500 EOI5@32500 EOI4@33000",
        [_LEVEL_0, ("TH002", 0, 2, 22000, 23000)],
    ),
    "unmapped sources": ("EOI6@0 EOI7@1000 EOI8@2000", []),
    "out of order": (
        "EOI1@0 EOI2@1000 EOI2@3000 EOI1@2000 EOI2@6000 EOI2@4000 EOI1@5000 EOI1@7000 EOI6@0 EOI2@8000 EOI2@12000 "
        "EOI2@9100 EOI1@9000 EOI2@13000 EOI2@10000 EOI1@11000 EOI2@17000 EOI1@15000 EOI1@20500 EOI1@16000 "
        "EOI2@21500 EOI2@19000 EOI6@21600",
        [_LEVEL_0, _LEVEL_1, _LEVEL_2],
    ),
}


def get_scenario_events(name):
    """Return the scenario's (eoi_id, time_ms) events in arrival order."""
    events = (event.split("@") for event in SCENARIOS[name][0].split())
    return [(source, ORIGIN_MS + int(offset)) for source, offset in events]


def get_scenario_alerts(name):
    """Return the scenario's expected alerts in the consumer-facing schema."""
    return [
        (
            True,
            rule_id,
            level_no,
            count,
            ORIGIN_MS + start,
            ORIGIN_MS + end,
            end - start,
        )
        for rule_id, level_no, count, start, end in SCENARIOS[name][1]
    ]
