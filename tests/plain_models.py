"""Unoptimized reference implementations of several jobs, intended for small inputs."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.brute_force import tokens


def recurring_phrases(lines, min_size=3, min_docs=5):
    """Find recurring phrases in (doc, text) pairs by enumerating the n-grams of every line."""
    occurrences = defaultdict(list)
    for doc, text in lines:
        words = [None, *tokens(text), None]
        for start in range(1, len(words)):
            for stop in range(start + min_size, len(words)):
                before, *phrase, after = words[start - 1 : stop + 1]
                occurrences[" ".join(phrase)].append((doc, before, after))
    results = []
    for phrase, matches in occurrences.items():
        docs, *contexts = map(set, zip(*matches))
        if len(docs) >= min_docs and all(
            len(ctx) > 1 or None in ctx for ctx in contexts
        ):
            results.append((phrase, len(phrase.split()), len(matches), len(docs)))
    return sorted(results)


def compute_file_coverage(records):
    """Compute byte-level coverage for each file from (file_id, offset, text) records."""
    files = defaultdict(lambda: defaultdict(list))
    results = []
    for file_id, offset, text in records:
        files[file_id][offset] += [] if text is None else [text.encode() + b"\n"]
    for file_id, offsets in sorted(files.items()):
        lines = {
            n: max(sorted(texts), key=len)
            for n, texts in sorted(offsets.items())
            if texts
        }
        coverage = Counter(
            start + n for start, line in lines.items() for n in range(len(line))
        )
        expected_range, lost = range(max(offsets) + 1), len(offsets) - len(lines)
        missing = len(expected_range) - sum(n in expected_range for n in coverage)
        misplaced = sum(n < 0 or coverage[n] > 1 for n in lines)
        content = b"".join(lines.values())
        status = (
            "conflict" if misplaced else "incomplete" if lost or missing else "whole"
        )
        size_and_crc = (
            (len(content), zlib.crc32(content)) if status == "whole" else (None, None)
        )
        results.append(
            (file_id, len(lines), lost, missing, misplaced, status, *size_and_crc)
        )
    return results


def average_linkage(names, distances):
    """Yield each merged cluster and its height, using the mean pairwise distance as linkage."""
    clusters, heights = [(index,) for index in range(len(names))], {}
    while len(clusters) > 1:
        for a, b in set(combinations(clusters, 2)) - heights.keys():
            heights[a, b] = sum(distances[i][j] for i in a for j in b) / (
                len(a) * len(b)
            )
        pairs = combinations(clusters, 2)
        _, merged, a, b = min(
            (round(heights[a, b], 9), sorted(a + b), a, b) for a, b in pairs
        )
        clusters = [
            *(cluster for cluster in clusters if cluster not in (a, b)),
            tuple(merged),
        ]
        yield tuple(names[index] for index in merged), heights[a, b]


def build_author_tree(documents):
    """Cluster authors hierarchically, given each author's list of count vectors."""
    freqs = [
        np.sum(docs, axis=0) / np.sum(docs)
        for docs in map(documents.get, sorted(documents))
    ]
    distances = [
        np.abs(freqs - author_freqs).sum(axis=1).tolist() for author_freqs in freqs
    ]
    return list(average_linkage(sorted(documents), distances))


def compute_bootstrap_support(documents, replicates=400):
    """Return the fraction of bootstrap replicates in which each cluster appears."""
    rng, support = np.random.default_rng(1), Counter()
    documents = {name: np.array(vectors) for name, vectors in documents.items()}
    for _ in range(replicates):
        resampled = {
            name: rng.choice(docs, len(docs)) for name, docs in documents.items()
        }
        support.update(
            {cluster: 1 / replicates for cluster, _ in build_author_tree(resampled)}
        )
    return support


class KneserNey:
    """Trigram language model with interpolated Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.after_two = defaultdict(Counter)
        self.after_one = defaultdict(Counter)
        for words in map(tokens, texts):
            for first, second, third in zip(words, words[1:], words[2:]):
                self.after_two[first, second][third] += 1
        for (_, second), successors in self.after_two.items():
            self.after_one[second].update(successors.keys())
        counts = Counter(
            word for successors in self.after_one.values() for word in successors
        )
        self.words = sorted(counts)
        self.places = {word: index for index, word in enumerate(self.words)}
        self.shares = np.array([counts[word] for word in self.words]) / max(
            counts.total(), 1
        )

    def probabilities(self, first, second):
        probs = self.shares
        for successors in filter(
            None, (self.after_one[second], self.after_two[first, second])
        ):
            probs = 0.75 * len(successors) * probs
            for word, count in successors.items():
                probs[self.places[word]] += count - 0.75
            probs /= successors.total()
        return probs

    def suggestions(self, decimals=12):
        for context, successors in sorted(self.after_two.items()):
            if successors.total() >= 5:
                probs = self.probabilities(*context)
                for rank, n in enumerate(
                    np.argsort(-probs.round(decimals), stable=True)[:5], 1
                ):
                    yield *context, rank, self.words[n], successors[
                        self.words[n]
                    ], probs[n]


def fit_poisson_effects(documents, word):
    """Fit an L2-regularized Poisson regression for one word and yield its effect rows.

    Uses Newton's method. Each document is a (word counts, author, genre, year) tuple.
    """
    counts = np.array([word_counts[word] for word_counts, *_ in documents])
    if not counts.any():
        return
    lengths = np.array([word_counts.total() for word_counts, *_ in documents])
    terms = {("base", None): np.ones(len(counts))}
    terms["trend", None] = np.array([(year - 2000) / 10 for *_, year in documents])
    for column, factor in enumerate(("author", "genre"), 1):
        levels = np.array([str(document[column]) for document in documents])
        terms |= {(factor, level): levels == level for level in set(levels.tolist())}
    design = np.column_stack(list(terms.values()))
    penalty = np.diag([0] + [1] * (len(terms) - 1))
    coefs = np.eye(len(terms))[0] * np.log(counts.sum() / lengths.sum())
    while True:
        means = lengths * np.exp(design @ coefs)
        gradient = (counts - means) @ design - penalty @ coefs
        step = np.linalg.solve(design.T * means @ design + penalty, gradient)
        coefs += step / max(1, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-9:
            break
    for ((factor, level), mask), coef in zip(terms.items(), coefs):
        yield word, factor, level, sum(
            counts if level is None else counts[mask]
        ), np.exp(coef)
