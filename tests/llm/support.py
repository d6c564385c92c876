"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row key range span spans anchor place text_hash node fingerprint count number shard dimension "
    "start length ids score toxic fold sketch content payload n_tokens n_bytes first_id "
    "rest outcome"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's 9.30, isn't it?  We'll  see.\n\n  Yes,no.e.g. ",
    "ÉCOLE Straße İstanbul ΟΔΟΣ. é ́x a.́",
    "漢字かな交じり文。 😀😀 👩‍👩‍👧 a  b　 c \nd\u0085 e\x1c f\x00 g",
    "<|endoftext|> x<|endoftext|>.y <|startoftext|> <|endof",
    "12345678901234567890 ... ,,, !!! ''s 'S '''ll",
]
SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po".split(),
    "bb": "sch ung keit ver ach pf tz ein".split(),
    "cc": "eau oi que é ment ç eux ai".split(),
}


def words(seed, count, lang="aa"):
    """Generate ``count`` random words in one of three synthetic languages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    """Generate a text of ``count`` synthetic words with punctuation and line breaks."""
    rng = random.Random(f"marks {seed}")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 5, 1], k=count)
    return "".join(
        word + separator
        for word, separator in zip(words(seed, count, lang), separators)
    ).strip()


def corpus(spark, rows, num_partitions=3):
    """Build a DataFrame of (doc_id, text) or (doc_id, text, lang) rows plus conflicting columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark, table).repartition(num_partitions)


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
