"""Secret scans, ranked search and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from sensorplan.llm import ranked_search, secret_scan, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


# --------------------------------------------------------------------------- secrets


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def plain_forms(text: str) -> list[tuple[str, int, int]]:
    """Known forms by the plain patterns, without the shortcuts of the operator."""
    assign = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    rules = (
        (rf"{assign}[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    )
    found = [(m.start(), k, m.end()) for k, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m)]
    return [(secret_scan.KINDS[k], start, end) for start, k, end in sorted(found)]


def test_known_forms_match_the_plain_patterns():
    # Made-up credentials: random pieces of the characters and words that the patterns look for.
    rng = random.Random(3)
    pieces = [*"ab09fF'\" :==.é\n", "token", "TOKEN", "api_key", "ApiKey", "ſecret", "password", "AKIA", "AKIA" + "Z9" * 9, "deadbeef" * 3, "0a" * 11, "  "]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert secret_scan.known_forms(text) == plain_forms(text)


def test_random_strings_are_found_and_public_ones_are_not(spark, rank_file):
    # Made-up credentials, and public strings that only look like some.
    hidden = ["q7Zt0vKx93LmPq2RbW8s", "xk9-Qz71vbn_TTy3hw0Rk2Lp", "Zx9" * 700 + "q7Zt0vKx93LmPq2"]
    public = [
        "5d41402abc4b2a76b9719d911017c592A"[:32].upper(), "123e4567-e89b-12d3-a456-426614174000", "2024-01-31-2025-02-28-77", "44177442803515474417",
        "sensor_type_id_2024_v3_x", "getUserAccountBalance2", "internationalization/of/everything", "Rindfleischetikettierungsaufgabe", "=" * 40, "",
    ]
    texts = [None, *(f"é {value}, so" for value in hidden + public)]
    rows = spark.createDataFrame([(text, "own", 1) for text in [*texts, texts[1]]], "text string, secrets string, base int")
    found = secret_scan.with_secrets(rows, rank_file)
    assert found.columns == ["text", "secrets", "base"]
    result = [(row.text, row.secrets) for row in found.collect()]
    for text, secrets in result:
        spans = None if secrets is None else [(s.kind, text[s.start : s.end]) for s in secrets.added]
        assert spans == (None if text is None else [("random", value) for value in hidden if value in text])
    masked = [row.text for row in secret_scan.without_secrets(rows, rank_file).collect()]
    assert masked[1] == "é <secret>, so" and masked[0] is None and masked[-2] == texts[-1]


def test_overlapping_secrets_are_masked_once(spark, rank_file):
    digest = "0123456789abcdef01234567"  # made up
    rows = spark.createDataFrame([(f'token = "{digest}" and {digest}',)], "text string")
    assert secret_scan.without_secrets(rows, rank_file).first().text == '<secret>" and <secret>'


def test_a_long_text_takes_linear_time(rank_file):
    with open(rank_file, "rb") as file:
        lines = file.read()
    text = "token " * 50_000 + "a1B" * 200_000 + " " * 300_000 + "secret" * 50_000
    assert secret_scan.known_forms(text) == []
    assert [kind for kind, _, _ in secret_scan.random_strings(text, [], lines)] in ([], ["random"])


# --------------------------------------------------------------------------- ranked search


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    """Every document scored for every item."""
    counted = [(doc_id, Counter(word.translate(LOWER) for word in TERM.findall(text or ""))) for doc_id, text in docs]
    lengths = [sum(count.values()) for _, count in counted]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(word for _, count in counted for word in count)
    rows = []
    for item_id, text in set(items):
        wanted = Counter(word.translate(LOWER) for word in TERM.findall(text or ""))
        scores = []
        for (doc_id, count), length in zip(counted, lengths, strict=True):
            score = 0
            for word in wanted.keys() & count.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1)))
                norm = 100 - 25 + (25 * length * n_docs) // total
                score += wanted[word] * weight * ((1_000_000_000 * count[word]) // (1000 * count[word] + 12 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, entry[3], -entry[0]) for rank, entry in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé9", k=rng.randint(1, 4))) for _ in range(150)]
    words = sorted(words, key=len) + ["Été", "STRASSE", "straße"]
    prose = lambda n: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    texts = [None, "", " .,; ", "one-two", prose(30_000), *(prose(rng.randint(1, 200)) for _ in range(400))]
    texts += [texts[20]] * 60  # ties: exact copies
    docs = [(None if k % 90 == 7 else k, text) for k, text in enumerate(texts)] + [(20, texts[20]), (21, "éa")]
    items = [(k, prose(rng.randint(1, 60))) for k in range(25)] + [(90, texts[20]), (91, None), (92, "!"), (93, "nowhere"), (94, "ab AB ab"), (None, "été a"), (90, texts[20])]
    table = lambda rows, name: spark.createDataFrame([(*row, 1, "x") for row in rows], f"{name} long, text string, rank int, query string")
    expected = plain_ranking(docs, items, 20)
    found = ranked_search.ranked_search(table(docs, "doc_id").repartition(3), table(items, "item_id"))
    assert Counter(map(tuple, found.collect())) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = ranked_search.ranked_search(table(docs, "doc_id").repartition(3), table(items, "item_id"))
        assert Counter(map(tuple, found.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    n = 20_000
    row, term = np.tile(np.arange(n), 2), np.repeat([0, 1], n)
    impact = np.concatenate([rng.permutation(n), rng.permutation(n)]) + 1
    impact[[5, n + 5]] = 10 * n
    shard = ranked_search.Shard(row, term, impact, 2)
    met, scores = shard.best(np.array([0, 1]), np.array([1, 1]), 1, 0)
    assert (met.tolist(), scores.tolist()) == ([5], [20 * n])


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


# --------------------------------------------------------------------------- whitening


def whitened_rows(spark, vectors: list, most: int = 32):
    rows = spark.createDataFrame([(k, vector, "own") for k, vector in enumerate(vectors)], "id long, v array<float>, whitened string")
    return whitening.with_whitening(whitening.whole_numbers(rows.repartition(3), "v"), "v", most).orderBy("id").collect()


def test_whitening_matches_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    plain = (rng.normal(size=(300, 7)) * [30, 9, 5, 3, 2, 1, 0.3]) @ np.linalg.qr(rng.normal(size=(7, 7)))[0]
    plain[10] = plain[11]
    vectors = [*plain.astype(np.float32).tolist(), None, [], [1.0, None] * 3 + [1.0], [float("nan")] * 7, [float("inf")] * 7, [-3e38] * 7, [1.0] * 6]
    rows = whitened_rows(spark, vectors, 5)
    x = np.floor(64 * plain.astype(np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / len(x)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    values, turn = values[::-1], turn[:, ::-1]
    expected = (centred @ turn / np.sqrt(values))[:, :5]
    found = np.array([[part.value for part in row.whitened.components] for row in rows])
    assert [row.id for row in rows] == list(range(300))
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-9
    assert np.allclose([part.explained for part in rows[0].whitened.components], (values / values.sum())[:5], rtol=1e-12)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(vector, x.sum(axis=0), strict=True)) for vector in x]
    assert [row.whitened.deviation for row in rows] == exact
    assert rows[0].whitened.n == 300 and 0 < rows[0].whitened.identity_error < 1e-9


def test_components_without_variance_are_left_out(spark):
    line = [[float(k), 2.0 * k, 5.0] for k in range(9)]
    assert [len(row.whitened.components) for row in whitened_rows(spark, line)] == [1] * 9
    assert [row.whitened.components for row in whitened_rows(spark, [[1.0, 2.0]] * 3)] == [[]] * 3
    assert whitened_rows(spark, [None, []]) == []


def test_small_eigenvalues_are_accurate():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    factor = rng.normal(size=(40, 40)) * np.logspace(0, -6, 40)[:, None]
    values, components = whitening.jacobi(whitening.pivoted_cholesky(factor @ factor.T))
    assert np.allclose(np.sqrt(values), np.linalg.svd(factor, compute_uv=False), rtol=1e-6)
    assert np.abs(components.T @ components - np.eye(40)).max() < 1e-12
    values, _ = whitening.jacobi(whitening.pivoted_cholesky(turn @ np.diag(np.arange(40.0)) @ turn.T))
    assert len(values) == 39 and np.allclose(values, np.arange(39, 0, -1.0))
