"""Builders for test input tables. All names, texts and corrupt files here are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexitally.sources.tables import TABLE_SCHEMAS
from lexitally.vocabulary import COMMON_WORDS

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes):
    """Return the timestamp ``minutes`` after ``START_TIME``, or None if ``minutes`` is None."""
    return None if minutes is None else START_TIME + timedelta(minutes=minutes)


def make_line(doc, text, *, folder="main", file_id=1, offset=0, written=0, arrived=0):
    """Build a ``corpus_lines`` row."""
    return (
        doc,
        folder,
        file_id,
        offset,
        text,
        timestamp_at(written),
        timestamp_at(arrived),
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows using the named input table's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, but=None, **rows):
    """Write all input tables except ``but``. Tables other than the vocabulary default to empty."""
    rows.setdefault(
        "vocabulary", [(word, n) for n, word in enumerate(COMMON_WORDS, 1)][::-1]
    )
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS.keys() - {but}:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder, files):
    """Write a mapping of relative paths to text or bytes as files under ``folder``."""
    for relative_path, content in files.items():
        path = Path(folder) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def make_edge_case_rows():
    """Return rows covering the jobs' edge cases, keyed by table name."""
    return {
        "corpus_lines": _make_edge_case_lines() + _make_long_documents(),
        "text_files": _make_edge_case_files(),
        "documents": [
            (2, "the the of", "en"),
            (10, "The of\nand AND and", "en"),
            (-1, "one two three", None),
            (3, None, "de"),
            (4, "zebra zebra", "fr"),
            (5, "", ""),
        ],
        "doc_changes": [
            (-5, "long0", "put", "the the", timestamp_at(50)),
            (1, "Total", "delete", "the of", timestamp_at(10)),
            (2, "new", "put", "of of\nof", timestamp_at(20)),
            (2, "new", "put", "of of\nof", timestamp_at(20)),
            (3, "new", "put", "of of of to", timestamp_at(20)),
            (4, None, "put", "the", timestamp_at(1)),
            (5, "a, b", "PUT", "the", timestamp_at(1)),
            (6, "a, b", None, "the", timestamp_at(1)),
            (7, "a, b", "put", "the", None),
            (8, "total", "put", None, timestamp_at(1)),
            (9, "unknown", "delete", None, timestamp_at(1)),
            (10, "Total", "put", "and and", timestamp_at(5)),
            (11, "long0", "put", "the the", timestamp_at(60)),
            (12, "tie", "put", "of of of", timestamp_at(0)),
            (2**62 + 1, "no hits", "put", "we", timestamp_at(0)),
        ],
        "doc_catalog": [
            ("Total", 1, "", 1999, False),
            ("a, b", None, "Poem", -5, True),
            ("only listed", 2, "poem", 2000, False),
            ("no tokens", 2, "poem", 1900, False),
            ("no hits", None, None, None, False),
            *(
                (f"long{n}", n % 3, f"genre{n % 2}", 1990 + n, n % 4 == 0)
                for n in range(12)
            ),
        ],
        "word_lists": [
            *(
                ("watch", entry)
                for entry in (" Zebra ", "zebra", "OF", "a b", "", None, "of\n")
            ),
            ("", "the"),
            ("Watch", "\N{KELVIN SIGN}"),
            ("a/b=c é", "42"),
            ("a/b=c é", "\tthe"),
            ("unusable", "café"),
            ("unseen", "nowhere"),
        ],
        "saved_searches": list(
            enumerate(
                [
                    "the the",
                    "THE, the!",
                    "zebra of",
                    "of",
                    None,
                    "",
                    "?!",
                    "nowhere the",
                ]
            )
        ),
    }


def _make_edge_case_lines():
    return [
        make_line("Total", "The the THE of", file_id=1),
        make_line("Total", "The the THE of", file_id=1),
        make_line("Total", "The the", file_id=1, arrived=3 * 1440),
        make_line("Total", "the zebra", file_id=1, offset=20, written=30, arrived=90),
        make_line("Total", "", file_id=1, offset=30),
        make_line("Total", "of zebra", file_id=1, offset=31, written=60, arrived=121),
        make_line(
            "Total", "of of of", file_id=1, offset=3 << 20, written=91, arrived=50
        ),
        make_line(
            "total", "It's éa the1 the_of \N{KELVIN SIGN} İt 42 \U0001f600", file_id=2
        ),
        make_line("a, b", None, file_id=3, folder="Main"),
        make_line(
            "a, b",
            "to be\tor not",
            file_id=3,
            folder="Main",
            written=None,
            arrived=1440,
        ),
        make_line(
            "a, b", "to be", file_id=5, folder="../é x=1", written=-1, arrived=1439
        ),
        make_line("a, b", "or not to be", file_id=4, folder=""),
        make_line("x the,1", "and", file_id=6),
        make_line("a,1", "and", file_id=7),
        make_line("two\nlines", "and", file_id=8),
        make_line("", "and a", file_id=9),
        make_line(" ", "a about", file_id=10),
        make_line("\U0001f600", "we", file_id=11),
        make_line("～", "we", file_id=12),
        make_line("no text", None, file_id=13, folder="quiet", arrived=5 * 1440),
        make_line("no tokens", " ?! ", file_id=14, folder="quiet"),
        make_line("no hits", "zebra", file_id=16, folder="no hits"),
        make_line("no hits", "zebra zebra", file_id=15, folder="no hits"),
    ]


def _make_long_documents():
    sample = random.Random(0).choices
    words = [*COMMON_WORDS[:12], "zebra", "okapi", "lemur", "ibis"]
    return [
        make_line(
            f"long{doc_index}",
            " ".join(sample(words, k=40)),
            file_id=100 + doc_index,
            offset=200 * line_index,
            written=400 * doc_index + 20 * line_index,
            arrived=400 * doc_index + 55 * line_index,
        )
        for doc_index in range(14)
        for line_index in range(3)
    ]


def _make_edge_case_files():
    compressed = gzip.compress(b"the of\r\nand " * 50)
    files = {
        "p/notes.txt": b"the\rof\r\n\nand",
        "q/notes.txt": b"\xef\xbb\xbfThe\n",
        "q/deep/er/a b+c%20d,@1.txt": b"and\xffto \xed\xa0\x80 \xe2\x82\n\xef\xbb\xbfa\n\n",
        "q/Total": b"to to",
        "k=v/z.txt.gz": compressed + gzip.compress(b"we"),
        "p/empty.txt": b"",
        "p/empty.txt.gz": gzip.compress(b""),
        "p/mark only.txt": b"\xef\xbb\xbf",
        "p/[no] {hits}*.txt": b"zebra\n",
        "p/_upload.txt.gz": compressed[:-10],
        "p/_k=v.txt.gz": b"the",
        "p/.hidden": b"the",
        "_drafts/b.txt": b"the be",
        "_drafts/.c.txt": b"the",
        "p/.old/c [1].txt": b"of",
        "p/d._COPYING_": b"\xef\xbb\xbfand \xff\r\nto",
        "p/e,f {1}._COPYING_": b"to",
        "p/log 12:30.txt": b"at",
    }
    return [
        (path, content, timestamp_at(-9000 * n))
        for n, (path, content) in enumerate(files.items())
    ]
