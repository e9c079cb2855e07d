"""Output contract checks for jobs that have no reference SQL query."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
from pytest import approx

from tests import brute_force, plain_models
from tests.brute_force import count_tokens_by_key

CONTRACT_CHECKS = {}


def register_contract(schema):
    """Register a check and its expected schema. The function name must match the job name."""

    def register(check):
        CONTRACT_CHECKS[check.__name__] = schema, check
        return check

    return register


def assert_satisfies_contract(job_name, result_df, tables_dir):
    schema, check = CONTRACT_CHECKS[job_name]
    assert ", ".join(" ".join(column) for column in result_df.dtypes) == schema
    check(
        [tuple(row) for row in result_df.collect()], brute_force.InputTables(tables_dir)
    )


@register_contract("line_no bigint, line string")
def bag_of_words_files(rows, data):
    assert sorted(rows) == list(
        enumerate(brute_force.format_bag_of_words_lines(data.file_hits), 1)
    )


@register_contract("line_no bigint, line string")
def word_distribution_files(rows, data):
    assert sorted(rows) == list(
        enumerate(brute_force.format_distribution_lines(data.file_hits), 1)
    )


@register_contract("doc string, line string")
def stream_bag_of_words_files(rows, data):
    lines = brute_force.format_bag_of_words_lines(data.file_hits)
    assert sorted(rows) == list(zip(sorted(data.file_hits), lines))


@register_contract("text string")
def scan_text(rows, data):
    assert Counter(rows) == Counter((text,) for _, _, text in data.file_lines)


@register_contract("path string, doc string, text string")
def read_corpus(rows, data):
    assert Counter(rows) == Counter(data.file_lines)


@register_contract(
    "path string, status string, stored_bytes bigint, valid_utf8 boolean, lines bigint, hits bigint"
)
def input_file_audit(rows, data):
    files = data.rows("text_files", "path", "content")
    assert sorted(rows) == sorted(
        expected_audit_row(*file, set(data.vocabulary)) for file in files
    )


def expected_audit_row(path, content, vocabulary):
    """Return the expected audit row for one file."""
    raw = brute_force.decompress(path, content)
    if raw is None:
        return path, "damaged", len(content), None, None, None
    text = raw.decode(errors="replace")
    hits = sum(token in vocabulary for token in brute_force.tokens(text))
    conditions = {
        "hidden": brute_force.is_hidden(path),
        "empty": not raw,
        "no_hits": not hits,
    }
    status = next(
        (status for status, matched in conditions.items() if matched), "counted"
    )
    return path, status, len(content), text.encode() == raw, len(raw.splitlines()), hits


@register_contract("folder string, day date, tokens bigint, distinct_words bigint")
def approx_distinct_words(rows, data):
    groups = count_tokens_by_key(
        ((folder_key, day_key), text)
        for folder, arrived_at, text in data.rows(
            "corpus_lines", "folder", "arrived_at", "text"
        )
        for folder_key in (folder, None)
        for day_key in (arrived_at.date(), None)
    )
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for folder, day, tokens, distinct in rows:
        assert tokens == groups[folder, day].total()
        assert distinct == approx(len(groups[folder, day]), rel=0.05, abs=2)


@register_contract("folder string, word string, estimate bigint")
def approx_frequent_words(rows, data):
    folder_counts = count_tokens_by_key(data.rows("corpus_lines", "folder", "text"))
    totals = {folder: counts.total() for folder, counts in folder_counts.items()}
    reported = {row[:2] for row in rows}
    assert len(reported) == len(rows)
    for folder, word, estimate in rows:
        assert folder_counts[folder][word] >= 0.0008 * totals[folder]
        assert abs(estimate - folder_counts[folder][word]) <= 0.0001 * totals[folder]
    for folder, counts in folder_counts.items():
        assert {
            (folder, w) for w, n in counts.items() if n >= 0.001 * totals[folder]
        } <= reported


@register_contract("list_name string, word string, estimate bigint")
def approx_word_lookup(rows, data):
    totals = count_tokens_by_key(
        (0, text) for (text,) in data.rows("corpus_lines", "text")
    ).get(0, Counter())
    entries = data.rows("word_lists", "list_name", "entry")
    normalized = {(name, (entry or "").strip(" ").lower()) for name, entry in entries}
    valid_entries = [
        (name, word) for name, word in normalized if re.fullmatch("[a-z0-9]+", word)
    ]
    assert sorted(row[:2] for row in rows) == sorted(valid_entries)
    errors = {(word, estimate - totals[word]) for _, word, estimate in rows}
    assert len(errors) == len(dict(errors))
    assert all(error >= 0 for _, error in errors)
    error_bound = 0.00001 * totals.total()
    assert sum(error > error_bound for _, error in errors) <= 0.01 * len(errors)


@register_contract("word string, percent int, docs bigint, rate double")
def approx_rate_quantiles(rows, data):
    rates = defaultdict(list)
    for doc, hits in data.hits.items():
        length = data.words[doc].total()
        for word, count in hits.items():
            rates[word].append(count / length)
    assert sorted(row[:2] for row in rows) == sorted(product(rates, (10, 50, 90, 99)))
    for word, percent, docs, rate in rows:
        assert docs == len(rates[word])
        ranks = np.flatnonzero(np.sort(rates[word]) == rate) + 1
        assert np.abs(ranks - docs * percent / 100).min() <= 1 + 0.002 * docs


@register_contract("word string, estimate bigint, std_error double")
def sampled_word_totals(rows, data):
    texts = (text for (text,) in data.rows("corpus_lines", "text"))
    totals, sum_sq = Counter(), Counter()
    for counts in count_tokens_by_key(enumerate(texts), set(data.vocabulary)).values():
        totals.update(counts)
        sum_sq.update({word: count**2 for word, count in counts.items()})
    assert sorted(row[0] for row in rows) == sorted(data.vocabulary)
    close = [
        abs(total - totals[word]) <= 12 * math.sqrt(sum_sq[word])
        for word, total, _ in rows
    ]
    assert np.mean(close) >= 0.95
    for word, estimate, std_error in rows:
        assert estimate / 10 <= round(std_error**2 / 90) <= sum_sq[word]


@register_contract("doc string, rank int, neighbour string, cosine double")
def approx_similar_documents(rows, data):
    doc_index = {doc: index for index, doc in enumerate(sorted(data.hits))}
    ranks = range(1, min(6, len(doc_index)))
    assert sorted(row[:2] for row in rows) == [
        (doc, rank) for doc in doc_index for rank in ranks
    ]
    vectors = np.array(
        [[data.hits[doc][word] for word in data.vocabulary] for doc in doc_index]
    )
    vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    neighbours_by_doc = defaultdict(dict)
    for doc, _, neighbour, cosine in sorted(rows):
        neighbours_by_doc[doc_index[doc]][doc_index[neighbour]] = cosine
    top_10_matches = 0
    for doc, neighbours in neighbours_by_doc.items():
        cosines, actual = vectors @ vectors[doc], list(neighbours.values())
        cosines[doc] = -1
        assert len(actual) == len(ranks) and actual == sorted(actual, reverse=True)
        assert np.allclose(actual, cosines[list(neighbours)], rtol=0, atol=1e-12)
        top_10_matches += sum(
            np.count_nonzero(cosines > cosine + 1e-9) < 10 for cosine in actual
        )
    assert top_10_matches >= 0.9 * len(rows)


@register_contract("doc string, cluster int, distance double")
def style_clusters(rows, data):
    assert sorted(row[0] for row in rows) == sorted(data.rates)
    if not rows:
        return
    docs, clusters, distances = zip(*rows)
    points = np.array([data.rates[doc] for doc in docs])
    clusters = np.array(clusters)
    num_clusters = min(10, len(np.unique(points, axis=0)))
    assert set(clusters) == set(range(num_clusters))
    dist_matrix = _distances_to_centroids(points, clusters)
    assert np.allclose(
        distances, dist_matrix[np.arange(len(points)), clusters], rtol=0, atol=1e-12
    )
    assert np.mean(distances <= dist_matrix.min(axis=1) + 1e-12) >= 0.99
    for seed in range(3):
        baseline = np.random.default_rng(seed).integers(num_clusters, size=len(points))
        for _ in range(50):
            baseline = _distances_to_centroids(points, baseline).argmin(axis=1)
        baseline_cost = np.square(
            _distances_to_centroids(points, baseline).min(axis=1)
        ).sum()
        assert np.square(distances).sum() <= 1.05 * baseline_cost + 1e-12


def _distances_to_centroids(points, clusters):
    centroids = (
        points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)
    )
    return np.column_stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )


@register_contract("doc string, component int, score double, variance_share double")
def style_components(rows, data):
    points = np.array([data.rates[doc] for doc in sorted(data.rates)])
    if len(np.unique(points, axis=0)) < 4:
        assert not rows
        return
    centred = points - points.mean(axis=0)
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:3]])
    docs, components, scores, shares = zip(*sorted(rows))
    assert list(zip(docs, components)) == [
        (d, n) for d in sorted(data.rates) for n in (1, 2, 3)
    ]
    assert np.allclose(scores, (centred @ axes.T).ravel(), rtol=0, atol=1e-9)
    assert np.allclose(
        np.reshape(shares, (-1, 3)), singular[:3] ** 2 / np.sum(singular**2)
    )


@register_contract("word string, neighbours bigint, strength bigint, score double")
def word_centrality(rows, data):
    edges = Counter()
    for (text,) in data.rows("corpus_lines", "text"):
        words = brute_force.tokens(text)
        for first, second in zip(words, words[1:]):
            if first != second:
                edges.update([(first, second), (second, first)])
    index = {word: i for i, word in enumerate(sorted({word for word, _ in edges}))}
    assert sorted(row[0] for row in rows) == list(index)
    if not rows:
        return
    src, dst, weight = np.array(
        [(index[a], index[b], n) for (a, b), n in edges.items()]
    ).T
    strength = np.bincount(src, weight)
    pagerank = np.full(len(index), 1 / len(index))
    for _ in range(200):
        pagerank = 0.15 / len(index) + 0.85 * np.bincount(
            dst, (pagerank / strength)[src] * weight
        )
    _, neighbours, strengths, scores = zip(*sorted(rows))
    assert np.array_equal(neighbours, np.bincount(src)) and np.array_equal(
        strengths, strength
    )
    assert np.abs(scores / pagerank - 1).max() <= 0.001


@register_contract("words string, size int, docs bigint")
def frequent_word_sets(rows, data):
    support = Counter()
    for hits in data.hits.values():
        top_words = sorted(word for word, _ in brute_force.rank_terms(hits)[:10])
        for size in range(1, len(top_words) + 1):
            support.update(combinations(top_words, size))
    frequent = (
        (words, docs) for words, docs in support.items() if 20 * docs >= len(data.hits)
    )
    assert sorted(rows) == sorted(
        (" ".join(words), len(words), docs) for words, docs in frequent
    )


@register_contract("word string, docs bigint, vector array<double>")
def latent_word_vectors(rows, data):
    doc_freqs = {
        word: docs for word, docs in data.document_frequencies.items() if docs >= 5
    }
    assert sorted(row[:2] for row in rows) == sorted(doc_freqs.items())
    if not rows:
        return
    words, docs, vectors = map(np.array, zip(*rows))
    counts = np.array(
        [[freqs[word] for word in words.tolist()] for freqs in data.words.values()]
    )
    tfidf = np.log1p(counts) * np.log(len(counts) / docs)
    dimensions = min(20, len(words))
    assert np.allclose(vectors.T @ vectors, np.eye(dimensions), rtol=0, atol=0.0001)
    max_energy = np.linalg.eigvalsh(tfidf @ tfidf.T)[-dimensions:].sum()
    assert np.square(tfidf @ vectors).sum() >= 0.95 * max_energy


@register_contract("kind string, name string, weights array<double>")
def topic_model(rows, data):
    terms = {w for w, docs in data.document_frequencies.items() if docs >= 5} - set(
        data.vocabulary
    )
    freqs = [
        (d, w, n)
        for d, counts in data.words.items()
        for w, n in counts.items()
        if w in terms
    ]
    expected_keys = {("word", word) for word in terms} | {
        ("doc", doc) for doc, _, _ in freqs
    }
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    if not rows:
        return
    docs = {name: np.array(weights) for kind, name, weights in rows if kind == "doc"}
    words = {name: np.array(weights) for kind, name, weights in rows if kind == "word"}
    assert all(len(weights) == 16 and min(weights) >= 0 for _, _, weights in rows)
    assert np.allclose(
        [mixture.sum() for mixture in docs.values()], 1, rtol=0, atol=1e-6
    )
    assert np.allclose(sum(words.values()), 1, rtol=0, atol=1e-6)
    totals, lengths = Counter(), Counter()
    for doc, word, count in freqs:
        totals[word] += count
        lengths[doc] += count
    size = totals.total()
    gain = (
        sum(n * math.log(docs[d] @ words[w] * size / totals[w]) for d, w, n in freqs)
        / size
    )
    # Using each document's empirical word frequencies gives the maximum log-likelihood gain.
    max_gain = (
        sum(n * math.log(n / lengths[d] * size / totals[w]) for d, w, n in freqs) / size
    )
    assert gain >= min(0.1, max_gain - 0.1)


@register_contract(
    "doc string, author_id bigint, predicted_author_id bigint, confidence double"
)
def author_classifier(rows, data):
    assert all(0 <= row[3] <= 1 for row in rows)
    _check_classifier([row[:3] for row in rows], data.hits, *data.labels("author_id"))


@register_contract("doc string, genre string, predicted_genre string")
def genre_classifier(rows, data):
    _check_classifier(rows, data.words, *data.labels("genre"))


def _check_classifier(rows, documents, labels, trainable):
    training = _check_predicted_documents(rows, documents, labels, trainable)
    priors = Counter(training.values())
    freqs = defaultdict(Counter)
    assert all(predicted in priors for _, _, predicted in rows)
    for doc, label in training.items():
        freqs[label].update(documents[doc])
    vocabulary = set().union(*freqs.values())
    totals = {
        label: counts.total() + len(vocabulary) for label, counts in freqs.items()
    }

    def predict_naive_bayes(doc):
        features = [
            (word, count)
            for word, count in documents[doc].items()
            if word in vocabulary
        ]
        return max(
            priors,
            key=lambda label: math.log(priors[label])
            + sum(
                n * math.log((freqs[label][word] + 1) / totals[label])
                for word, n in features
            ),
        )

    if labelled := [row for row in rows if row[1] is not None]:
        accuracy = np.mean([label == predicted for _, label, predicted in labelled])
        baseline = np.mean(
            [label == predict_naive_bayes(doc) for doc, label, _ in labelled]
        )
        assert accuracy >= baseline - 0.03 - 1 / math.sqrt(len(labelled))


@register_contract("doc string, pub_year int, predicted_year double")
def year_regression(rows, data):
    training = _check_predicted_documents(rows, data.rates, *data.labels("pub_year"))
    years = sorted(training.values())
    assert all(years[0] <= predicted <= years[-1] for _, _, predicted in rows)
    if labelled := [row for row in rows if row[1] is not None]:
        docs, y_true, y_pred = zip(*labelled)
        x_train, x_test = (
            np.array([[1, *data.rates[d]] for d in ids]) for ids in (training, docs)
        )
        y_ols = x_test @ np.linalg.lstsq(x_train, list(training.values()))[0]
        error, baseline = (
            np.linalg.norm(np.subtract(p, y_true)) for p in (y_pred, y_ols)
        )
        if len(training) <= x_train.shape[1]:
            # Least squares may be underdetermined, so also allow the training mean as a baseline.
            baseline = max(baseline, np.linalg.norm(np.mean(years) - np.array(y_true)))
        assert error <= 1.1 * baseline


def _check_predicted_documents(rows, documents, labels, trainable):
    """Assert that predictions cover exactly the held-out documents; return the training labels."""
    training = {doc: label for doc, label in trainable.items() if doc in documents}
    expected = [
        (doc, labels.get(doc)) for doc in documents if training and doc not in training
    ]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    return training


@register_contract(
    "file_id bigint, lines bigint, lost bigint, missing_bytes bigint, misplaced bigint, "
    "status string, size bigint, checksum bigint"
)
def reassemble_files(rows, data):
    records = data.rows("corpus_lines", "file_id", "byte_offset", "text")
    assert sorted(rows) == plain_models.compute_file_coverage(records)


@register_contract("step int, authors array<bigint>, height double, support double")
def author_style_tree(rows, data):
    documents = defaultdict(list)
    for doc, author in data.labels("author_id")[0].items():
        if doc in data.hits:
            documents[author].append([data.hits[doc][word] for word in data.vocabulary])
    tree = plain_models.build_author_tree(documents)
    support = plain_models.compute_bootstrap_support(documents)
    assert sorted(rows) == [
        (
            step,
            list(cluster),
            approx(height, abs=1e-12),
            approx(support[cluster], abs=0.15),
        )
        for step, (cluster, height) in enumerate(tree, 1)
    ]


@register_contract(
    "first_word string, second_word string, rank int, next_word string, cnt bigint, "
    "probability double"
)
def next_word_suggestions(rows, data):
    model = plain_models.KneserNey(
        text for (text,) in data.rows("corpus_lines", "text")
    )
    assert sorted(rows) == [
        (*row[:-1], approx(row[-1], rel=1e-12)) for row in model.suggestions()
    ]


@register_contract(
    "word string, factor string, level string, cnt bigint, multiplier double"
)
def word_rate_effects(rows, data):
    labels = [data.labels(column)[1] for column in ("author_id", "genre", "pub_year")]
    training_docs = [
        doc for doc in data.words if all(doc in lookup for lookup in labels)
    ]
    documents = [
        (data.words[doc], *(lookup[doc] for lookup in labels)) for doc in training_docs
    ]
    expected = {
        row[:4]: approx(row[4], rel=1e-5)
        for word in data.vocabulary
        for row in plain_models.fit_poisson_effects(documents, word)
    }
    assert len(rows) == len(expected) and {row[:4]: row[4] for row in rows} == expected
