"""In-memory Python reference implementations used to verify the Spark jobs."""

import gzip
import re
import zlib
from collections import Counter, defaultdict
from functools import cached_property
from posixpath import basename

import numpy as np
import pyarrow.parquet as pq


def tokens(text):
    return re.findall("[a-z0-9]+", (text or "").lower())


def decompress(path, content):
    """Return the file content, decompressing ``.gz`` files, or None if the archive is corrupt."""
    if not path.endswith(".gz"):
        return content
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def is_hidden(path):
    return basename(path).startswith(("_", "."))


def rank_terms(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def format_bag_of_words_lines(doc_counts):
    """The bag-of-words report of each document's counts."""
    return [
        f"{doc} {', '.join(str(count) for _, count in sorted(doc_counts[doc].items()))}"
        for doc in sorted(doc_counts)
    ]


def format_distribution_lines(doc_counts):
    """The word-distribution report of each document's counts."""
    max_counts = Counter()
    for counts in doc_counts.values():
        max_counts |= counts
    return [
        name + "".join(f" {word},{count}" for word, count in rank_terms(counts))
        for name, counts in [*sorted(doc_counts.items()), ("Total", max_counts)]
    ]


def count_tokens_by_key(keyed_texts, vocabulary=None):
    """Count tokens per key from (key, text) pairs, omitting keys with no matching tokens."""
    counts = defaultdict(Counter)
    for key, text in keyed_texts:
        counts[key].update(
            token for token in tokens(text) if vocabulary is None or token in vocabulary
        )
    return {key: token_counts for key, token_counts in counts.items() if token_counts}


class InputTables:
    """In-memory view of the input tables in a directory."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, table_name, *columns):
        table = pq.read_table(
            f"{self.folder}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*(table[column].to_pylist() for column in columns)))

    @cached_property
    def vocabulary(self):
        return [word for _, word in sorted(self.rows("vocabulary", "word_no", "word"))]

    @cached_property
    def words(self):
        """Per-document counts of all words."""
        return count_tokens_by_key(self.rows("corpus_lines", "doc", "text"))

    @cached_property
    def hits(self):
        """Per-document counts of vocabulary words."""
        return count_tokens_by_key(
            self.rows("corpus_lines", "doc", "text"), set(self.vocabulary)
        )

    @cached_property
    def rates(self):
        """Relative term frequency vectors for documents with at least 100 tokens."""
        return {
            doc: np.array([counts[word] for word in self.vocabulary]) / counts.total()
            for doc, counts in self.words.items()
            if counts.total() >= 100
        }

    @cached_property
    def document_frequencies(self):
        return Counter(word for counts in self.words.values() for word in counts)

    @cached_property
    def file_lines(self):
        """A (path, file name, text) tuple for every line of the non-hidden files."""
        return [
            (path, basename(path), line.decode(errors="replace"))
            for path, content in self.rows("text_files", "path", "content")
            if not is_hidden(path)
            for line in decompress(path, content)
            .removeprefix(b"\xef\xbb\xbf")
            .splitlines()
        ]

    @cached_property
    def file_hits(self):
        return count_tokens_by_key(
            ((doc, text) for _, doc, text in self.file_lines), set(self.vocabulary)
        )

    def labels(self, column):
        """Return a catalog column's non-null labels by document, and their training subset."""
        rows = self.rows("doc_catalog", "doc", column, "held_out")
        labels = {doc: label for doc, label, _ in rows if label is not None}
        return labels, {
            doc: label
            for doc, label, held_out in rows
            if doc in labels and not held_out
        }
