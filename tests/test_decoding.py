"""Fuzz tests that compare the JSON readers with Python's parser on deliberately corrupted input."""

import random

from surgewatch.queries import loading
from surgewatch.sources.events import decode_records
from tests import brute_force, expected
from tests.helpers import assert_same_rows
from tests.odd_warehouse import write_warehouse

PAYLOADS = [
    b'{"eoiId":"AB","time":1741077519842}',
    b'{"time": 17, "eoiId": "\\u00d6\xc3\x96x"}',
    b'{"v":2,"o":{"eoiId":"X","time":0},"eoiId":"A","time":12,"t":["a",1.5e3,null,true]}',
    b'{"eoiId":["a",{"b":1}],"time":{"a":"b"}}',
]
NOISE_BYTES = (
    b"{}[]\",:\\ \n\t\r0-1.eE+/'utn#\x00\x0c\x7f\xff\xc3\xe2\x82\xed\xa0\xf0\x9f"
)

RULE_DOCUMENT_TEMPLATE = '{"rules":<[<{"rule":<{"id":<"ID">,"mapping":<[<"A">]>,"levels":<[<{"level":<0>,"count":<3>}>]>}>}>]>}'
CONTROL_DOCUMENT_TEMPLATE = (
    '{"controls":<[<{"control":<{"id":<"ID">,"breachStart":<5>,"breachLevel":<0>}>}>]>}'
)
REPLACEMENT_VALUES = [
    "null",
    '""',
    '"7"',
    "7",
    "-0",
    "7.0",
    "7e0",
    "2147483648",
    "9" * 19,
    "true",
    "[]",
    "[[]]",
    "{}",
    "07",
]


def corrupt_payload(rng, payload):
    corrupted = bytearray(payload)
    for _ in range(rng.randint(1, 3)):
        offset = rng.randrange(len(corrupted) + 1)
        corrupted[offset : offset + rng.choice([0, 0, 1, 1, 4, 99])] = rng.choices(
            NOISE_BYTES, k=rng.randrange(2)
        )
    return bytes(corrupted)


def generate_mutated_documents(template):
    """Yield one document for each combination of a <marked> template value and a replacement value."""
    marker_stack = []
    for index, character in enumerate(template):
        if character == "<":
            marker_stack.append(index)
        elif character == ">":
            prefix, suffix = template[: marker_stack.pop()], template[index + 1 :]
            yield from (
                (prefix + value + suffix).replace("<", "").replace(">", "")
                for value in REPLACEMENT_VALUES
            )


def test_corrupted_payloads(spark):
    rng = random.Random(1)
    payloads = [corrupt_payload(rng, rng.choice(PAYLOADS)) for _ in range(10_000)]
    records = spark.createDataFrame(
        list(enumerate(payloads)), "record_no int, payload binary"
    )
    assert_same_rows(
        decode_records(records).drop("payload"),
        [
            (record_no, *brute_force.decode(payload))
            for record_no, payload in enumerate(payloads)
        ],
    )


def test_documents_with_type_mismatches(spark, tmp_path):
    def build_file_rows(template):
        texts = enumerate(generate_mutated_documents(template))
        return [
            (file_id, "file.json", text.replace("ID", f"R{file_id}"))
            for file_id, text in texts
        ]

    folder = write_warehouse(
        tmp_path,
        definition_files=build_file_rows(RULE_DOCUMENT_TEMPLATE),
        control_files=build_file_rows(CONTROL_DOCUMENT_TEMPLATE),
    )
    inputs = expected.InMemoryWarehouse(folder)
    assert_same_rows(
        loading.file_rule_definitions(spark, folder),
        expected.file_rule_definitions(inputs),
    )
    assert_same_rows(
        loading.file_controls(spark, folder), expected.file_controls(inputs)
    )
