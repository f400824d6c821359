"""Build a small edge-case warehouse. All data, including the malformed JSON, is synthetic test data."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from surgewatch.schemas import TABLE_SCHEMAS

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
WEEK_START = 1_740_960_000_000

RULE_IDS = [f"R{number:02d}" for number in range(24)] + [
    "zHOT",
    "r01",
    'q"\\\t',
    "Ö温",
    "😀",
    "￮",
    "",
    "undefined",
]
SOURCES = [f"S{number:02d}" for number in range(40)] + ["", "Öl", "s�"]
UNMAPPED_SOURCES = [None, " S01 ", "s02", "öl", "ÖL", "\tS03", "nobody", "X" * 300]

INVALID_PAYLOADS = [
    "",
    " \t",
    "null",
    "7",
    "{}",
    "upstream reset",
    '[{"eoiId":"S01","time":5}]',
    '{"eoiId":"S01","time":5} x',
    '{"eoiId":"S01","time":5}]',
    '{"eoiId":"S01","time":5},{"_seal":1}]',
    '{"eoiId":"S01","time":5}{"eoiId":"S01","time":6}',
    '{"eoiId":"S01","time":5,}',
    '{"eoiId":"S01","time":5',
    "{'eoiId':'S01','time':5}",
    '{"eoiId":"S01","time":05}',
    '{"eoiId":"S01","time":5,"x":NaN}',
    '{"eoiId":"S\\q1","time":5}',
    '{"eoiId":"S\t1","time":5}',
    '{"time":5,"eoiId":"\\u00d"}',
    '{"eoiId":"S01","time":5.0}',
    '{"eoiId":"S01","time":5e3}',
    '{"eoiId":"S01","time":"5"}',
    '{"eoiId":"S01","time":true}',
    '{"eoiId":"S01","time":[5]}',
    '{"eoiId":"S01","time":253402300800000}',
    '{"eoiId":"S01","time":99999999999999999999999999999999999999999999}',
    '{"eoiId":1,"time":5}',
    '{"eoiId":{"a":1,"a":2},"time":5}',
    '{"EOIID":"S01","time":5}',
    '{"eoiId":"S01","Time":5}',
    '{"inner":{"eoiId":"S01","time":5}}',
    '{"eoiId":"S01",\r"time":5,"_seal":[1],"x":1,"x":2}',
]
INVALID_DOCUMENTS = [
    None,
    "",
    "[]",
    "{}",
    '{"ENTRYs":null}',
    '{"ENTRYs":[null,{},{"ENTRY":null},{"ENTRY":{}}]}',
    '{"ENTRYs":{"ENTRY":SOUND}}',
    '[{"ENTRYs":[{"ENTRY":SOUND}]}]',
    '{"ENTRYs":[{"ENTRY":SOUND}]} and more',
    '{"ENTRYs":[{"ENTRY":SOUND},',
    '{"ENTRYs":[{"ENTRY":SOUND},5]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":[]}]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":""}]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":{"id":7}}]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":{"mapping":[1],"breachStart":"1"}}]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":{"mapping":"S01","breachStart":1.0}}]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":{"levels":[{"count":2147483648}],"breachLevel":2147483648}}]}',
    '{"ENTRYs":[{"ENTRY":SOUND},{"ENTRY":{"levels":[{"count":1.0}],"breachLevel":true}}]}',
    '{"ENTRYs":[{"ENTRY":{"id":"HOLES","levels":[null,{"level":0}],"mapping":[null],"breachLevel":1}}]}',
    '{"_mistyped":"x","_seal":1,"ENTRYs":[{"ENTRY":{"id":"EXTRA","breachStart":1,"breachLevel":1}}]}',
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {**TABLE_SCHEMAS, "events": "event_type string, ts timestamp_ntz"}


def ms_to_datetime(time_ms, micros=0):
    return datetime(1970, 1, 1) + timedelta(milliseconds=time_ms, microseconds=micros)


def write_warehouse(folder, **tables):
    """Write one Parquet file per table. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(", "))
        ]
        rows = [dict(zip(dict(fields), row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_edge_case_warehouse(folder, seed=1):
    rng = random.Random(seed)
    rules = {rule_id: _random_rule(rng) for rule_id in RULE_IDS}
    rules["zHOT"] = ["HOT", "HOT2"], [
        (0, 12, 5 * MINUTE),
        (1, 30, 15 * MINUTE),
        (2, 9, HOUR),
        (3, 260, 2 * DAY),
    ]
    controls = [
        (
            10 + 3 * number,
            rng.choice(RULE_IDS + ["GONE"]),
            rng.randrange(4),
            status,
            _random_boundary_time(rng, -70, 1),
        )
        for number, status in enumerate(
            ["inprgrs"] * 14 + ["closed"] * 120 + ["INPRGRS", "inprgrs ", ""]
        )
    ]
    logged_rules = RULE_IDS + ["GONE"] + ["zHOT"] * 12
    control_records = [
        (
            number,
            rng.choice(logged_rules),
            rng.randrange(7),
            rng.randrange(-1, 4),
            _random_boundary_time(rng, 0, 1),
        )
        for number in range(250)
    ]
    closures = [
        (
            number,
            rng.choice(RULE_IDS + ["zHOT"] * 9 + [None]),
            _random_boundary_time(rng, -2, 7),
        )
        for number in range(160)
    ]
    archive = [
        (number, source, time, arrival)
        for number, (source, time, arrival) in enumerate(_generate_events(rng))
    ]
    tables = {
        "in_events": archive + rng.sample(archive, 40) + archive[5:6] * 60,
        "bus_records": [
            (
                number,
                rng.choice(["a", "b", "B", ""]) if number % 90 else "rare",
                arrival,
                payload,
            )
            for number, (payload, arrival) in enumerate(_generate_payloads(rng))
        ],
        "event_lines": _generate_event_lines(rng),
        "stored_rules": [
            (rule_id, rng.choice([None, "about"]), ms_to_datetime(0))
            for rule_id in RULE_IDS[1:] + ["IDLE"]
        ],
        "stored_mappings": [
            (key, source, _random_created_at(rng))
            for key, rule in rules.items()
            for source in rule[0]
        ],
        "stored_levels": [
            (key, *level, _random_created_at(rng))
            for key, rule in rules.items()
            for level in rule[1]
        ],
        "stored_controls": controls,
        "stored_control_levels": [
            (
                control[0],
                level,
                control[4]
                + timedelta(microseconds=rng.choice([-1500, 0, 999, 7_200_000_001])),
            )
            for control in controls + [(1, None, None, None, ms_to_datetime(0))]
            for level in rng.sample(range(-1, 5), rng.randrange(4))
        ],
        "control_records": control_records + control_records[:9],
        "breach_closures": closures + closures[:9] + [(900, "zHOT", None)],
        "definition_files": _generate_documents(
            rng, "rule", _generate_draft_rules(rng, rules)
        ),
        "control_files": _generate_documents(
            rng, "control", [_random_breach_state(rng) for _ in range(25)]
        ),
        "events": [
            (
                rng.choice(["error", "click", "view", "View", None]),
                _random_boundary_time(rng, 0, 5),
            )
            for _ in range(500)
        ]
        + [
            ("error", None),
            ("error", ms_to_datetime(-5)),
            ("error", ms_to_datetime(0, 999)),
        ],
    }
    return write_warehouse(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _random_boundary_time(rng, start_day, end_day):
    """Return a random timestamp within one microsecond of a half-hour boundary."""
    return ms_to_datetime(
        WEEK_START + rng.randrange(start_day * 48, end_day * 48) * 30 * MINUTE,
        rng.choice([-1, 0, 0, 1]),
    )


def _random_created_at(rng):
    return _random_boundary_time(rng, 0, 5) if rng.random() < 0.2 else ms_to_datetime(0)


def _random_rule(rng):
    durations = [
        0,
        2_000,
        MINUTE,
        4 * MINUTE,
        10 * MINUTE,
        25 * MINUTE,
        3 * HOUR,
        2 * DAY,
    ]
    levels = [
        (i, rng.randint(1, 4 + 5 * i), rng.choice(durations[i:]))
        for i in range(rng.randint(1, 5))
    ]
    invalid_levels = [[], levels[1:], levels + [(7, 1, 1)], [(0, 0, 5)], [(0, 2, -1)]]
    return rng.sample(SOURCES, rng.randrange(5)), (
        rng.choice(invalid_levels) if rng.random() < 0.2 else levels
    )


def _generate_events(rng):
    """Yield bursts of (source, time, arrival), using coarse time steps to produce ties and hit window boundaries."""
    for _ in range(330):
        source = rng.choice(SOURCES + UNMAPPED_SOURCES + ["HOT", "HOT2"] * 8)
        start = (
            WEEK_START
            + rng.randrange(-2, 7 * 8 + 2) * 3 * HOUR
            - rng.randrange(12) * MINUTE
        )
        step = rng.choice([500, 1_000, 30_000, MINUTE])
        for _ in range(rng.randint(1, 30 if source == "HOT" else 10)):
            time = start + step * rng.randrange(20)
            delay = rng.choice(
                [0] * 12 + [-MINUTE, 10 * MINUTE, 20 * MINUTE, 3 * HOUR, DAY]
            )
            arrival = ms_to_datetime(
                (time + delay) // MINUTE * MINUTE, rng.randrange(2)
            )
            yield source, rng.choice(
                [time] * 150 + [None, 0, -1, 1, time // 1000, time * 1000]
            ), arrival


def _serialize_payload(rng, source, time):
    fields = [
        ("eoiId", source),
        ("time", time),
        ("origin", {"eoiId": "S00", "time": 1}),
    ][: rng.randint(2, 3)]
    rng.shuffle(fields)
    return rng.choice(["{}", " {}\t"]).format(
        json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
    )


def _generate_payloads(rng):
    for source, time, arrival in _generate_events(rng):
        yield _serialize_payload(rng, source, time).encode().replace(
            "�".encode(), b"\xff"
        ), arrival
    invalid_payloads = [
        None,
        b"\x1f\x8b\x08\x00",
        b'\xef\xbb\xbf{"eoiId":"S01","time":5}',
        *map(str.encode, INVALID_PAYLOADS),
    ]
    yield from (
        (payload, ms_to_datetime(WEEK_START + DAY)) for payload in invalid_payloads
    )


def _generate_event_lines(rng):
    file_names = ["a.json", "A.json", "dir/b c+%41~*.json", "_温=.json", "", "007"]
    lines = [
        (rng.choice(file_names), _serialize_payload(rng, source, time))
        for source, time, _ in _generate_events(rng)
    ]
    lines += [("a.json", text) for text in INVALID_PAYLOADS] + [
        ("blank.json", " "),
        ("bad.json", "{"),
    ]
    return [(number, *line) for number, line in enumerate(lines)]


def _generate_draft_rules(rng, stored_rules):
    drafts = [
        (rule_id, _random_rule(rng))
        for rule_id in rng.choices(RULE_IDS + ["NEW1", "NEW2", "TOO_LONG_"], k=45)
    ]
    drafts += [(rule_id, stored_rules[rule_id]) for rule_id in ("R20", "R21", "zHOT")]
    drafts += [
        ("BIG", (["S00"], [(0, 2**31 - 1, 2**31 - 1)])),
        ("WIDE", (["X" * 300], [(0, 2, 2**31 - 1)])),
    ]
    return [
        {
            "id": rule_id,
            "mapping": sources + sources[:1] + [None],
            "levels": [
                dict(zip(("level", "count", "duration"), level))
                for level in reversed(levels)
            ],
        }
        for rule_id, (sources, levels) in drafts
    ]


def _random_breach_state(rng):
    return {
        "id": rng.choice(RULE_IDS),
        "breachStart": rng.choice([-1, 2**40, None]),
        "breachLevel": rng.randint(-1, 1),
    }


def _generate_documents(rng, entry_key, entries):
    texts = [
        json.dumps(
            {
                f"{entry_key}s": [
                    {entry_key: entry} for entry in entries[start : start + 4]
                ]
            },
            indent=2,
        )
        for start in range(0, len(entries), 4)
    ]
    valid_entry = '{"id":"LEAK","levels":[{"level":0,"count":1,"duration":1}],"breachStart":1,"breachLevel":1}'
    texts += [
        text and text.replace("ENTRY", entry_key).replace("SOUND", valid_entry)
        for text in INVALID_DOCUMENTS
    ]
    return [
        (7 * number - 30, rng.choice(["b.json", "a.json"]), text)
        for number, text in enumerate(texts)
    ]
