"""Synthetic text for the tests, and edge-case texts that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka ro mi tes lun ba vo shi el dra nu pé gor an tü fi zo ul".split()

EDGE_CASE_TEXTS = [None, None, "", "", " \t\r\n", "x", "one two", "\x00\x00\x00"]
EDGE_CASE_TEXTS += ["漢字" * 40, "😀 é" * 30, "İ ẞ \xa0\N{LINE SEPARATOR}"]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, count, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def table(spark, rows, schema="doc_id long, text string"):
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
