"""Small test inputs for the training-data operators. All text here is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ém ül".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's they'RE we've ''s 'r 'll'd x'm 3's ?'t",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "İstanbul ΟΔΟΣ é 가 ǅ ß ẞ Ⅷ ½ ² 𝟘 K × ÷",
    "no break em\u0085next\x1cfile​zero﻿   \u0085x",
    "日本語のテキスト 😀👍🏽 \x00 \U0010ffff",
    "two  spaces   three\n\nlines \n x\r\ny \t z  ",
    "2024-03-01 3.14159 (a|b) #$%& <tag> é. é, à'd",
]

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"abelrstvdm'' \n\t.,|<0É×é́ ", "the", "ing", "<|endoftext|>"])
    | st.characters(codec="utf-8"),
    max_size=40,
).map("".join)

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    base bucket cell component_id content count counts cutoffs fingerprint id identity ids kept key
    language limit n_tokens n_words offset piece piece_key position rank rate repeats score
    sequence_id size spans start stratum threshold toxic trusted a.b
    drawn form output Passages place secrets sketch transformed weight weights
""".split()


def prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_edge_case_rows():
    """Return (ID, text) rows with nulls, a very long text, a duplicate row and a reused ID."""
    duplicate_row = (40, prose("twice", 120))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (30, prose("long", 60_000)),
        duplicate_row,
        duplicate_row,
        (41, prose("first", 70)),
        (41, prose("second", 80)),
        (None, prose("unnamed", 90)),
        (None, None),
        (-(2**63), "smallest id"),
        (2**63 - 1, "largest id"),
    ]


def documents(spark, rows, schema_suffix=""):
    """Build a (doc_id, text) DataFrame, with any extra columns declared in ``schema_suffix``."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{schema_suffix}"
    ).coalesce(3)


def with_conflicting_columns(df):
    """Add columns whose names may collide with those an operator uses."""
    return df.withColumns(
        {
            name: lit("own")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_tables(folder, rows, labels):
    """Write ``documents`` from (ID, text, lang, source) rows and ``labels``; return the folder."""
    tables = {
        "documents": (
            [(*row, len(row[1] or "")) for row in rows],
            {
                "doc_id": "int64",
                "text": "str",
                "lang": "str",
                "source": "str",
                "n_chars": "int64",
            },
        ),
        "labels": (labels, {"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    }
    for name, (records, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in records], pa.schema(schema)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def junk(seed, n_words):
    """Generate low-quality text with symbol noise, all caps or repeated words, chosen by seed."""
    words = prose(seed, n_words).split()
    noisy_variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [words[i - i % 25] for i in range(len(words))],
    )
    return " ".join(noisy_variants[seed % 3])


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows):
    """Sort rows by ``repr`` for a null-safe ordering."""
    return sorted(rows, key=repr)
