"""The corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorplan.llm import captures, columns, decontamination, mixing, near_duplicates, personal_data, quality_classifier, quality_rules, repeated_passages, url_rules
from sensorplan.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, rest string, size string, node string, none string"


def made_up_texts() -> list[str | None]:
    """Random prose with exact copies, chains of ever more edited copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: rng.choices(words, k=n)
    passage = prose(30)
    texts: list[str | None] = [None, "", "  \n ", "one two", "One  two", "a b c d e"]
    for _ in range(12):
        text = prose(rng.randint(30, 150))
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(text))
            text = [*text]
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join([*prose(20), *passage, *prose(20)]))
    return [*texts, texts[-2], texts[-2]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "xx", None if k % 9 == 0 else f"s{k % 4}", "r", "s", "n", "0") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingle_set(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(docs):
    sets = {row.doc_id: shingle_set(row.text) for row in docs.collect()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {row.doc_id: tuple(row)[1:] for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_rows_without_an_id_join_groups(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "x y"), (None, None)], "doc_id long, text string")
    found = sorted(near_duplicates.near_duplicates(rows).collect(), key=str)
    assert Counter((row.doc_id, row.component_id, row.kept) for row in found) == {(None, 7, False): 1, (7, 7, True): 2, (None, None, True): 2}


def test_one_row_without_an_id_stays_of_each_group(spark):
    long = [f"w{k}" for k in range(60)]
    near = [" ".join([*long, end]) for end in ("x", "y", "z")]
    texts = ["only here and without any copy", "another text that stands alone", *["the same words three times over"] * 3, *near, "a b c d e f"]
    rows = spark.createDataFrame([*((None, text) for text in texts), (4, "a b c d e f")], "doc_id long, text string")
    left = [(row.doc_id, row.text) for row in near_duplicates.without_near_duplicates(rows).collect()]
    assert sum(text in near for _, text in left) == 1
    assert Counter(row for row in left if row[1] not in near) == Counter([*((None, text) for text in texts[:3]), (4, "a b c d e f")])
    groups = near_duplicates.near_duplicates(rows.where(F.col("text").isin(near))).collect()
    assert sorted(row.kept for row in groups) == [False, False, True]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99)], "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(k, 0) for k in range(41)} | {(99, 99), (100, 99)}


def left_by_every_window(docs) -> Counter:
    """Brute force: ids with the bytes outside all 50-byte windows that a document with a smaller id has too."""
    first: dict[bytes, float] = {}
    expected = Counter()
    order = lambda row: float("inf") if row.doc_id is None else row.doc_id
    for row in sorted(docs.collect(), key=order):
        text = (row.text or "").encode()
        covered = bytearray(len(text))
        for k in range(len(text) - 49):
            if first.setdefault(text[k : k + 50], order(row)) < order(row):
                covered[k : k + 50] = b"\1" * 50
        expected[row.doc_id, bytes(byte for byte, gone in zip(text, covered, strict=True) if not gone)] += 1
    return expected


def left_by_operator(docs) -> Counter:
    return Counter((row.doc_id, bytes(row.kept)) for row in repeated_passages.remove_repeated_passages(docs).collect())


def test_runs_move_short_anchors():
    words = np.random.default_rng(7).integers(97, 123, 4000, dtype=np.uint8).tobytes().decode()  # random letters, made up for this test
    columns = {"text": [words], "doc": [1], "text_key": [0], "place": [0]}
    runs = next(repeated_passages._runs(50, 18)(iter([pa.RecordBatch.from_pydict(columns)])))
    anchors = runs.column("anchor").to_numpy()
    assert len(np.unique(anchors)) > 100
    assert not (anchors & ((1 << 24) - 1)).any()


def test_repeated_passages_match_every_window(docs):
    assert left_by_operator(docs) == left_by_every_window(docs)


def test_runs_of_one_byte_match_at_any_length(spark):
    texts = ["a" + "-" * 60 + "b", "c" + "-" * 70 + "d", "-" * 200, "e" + "-" * 49, "f" + "=-" * 40 + "g", "h" + "=-" * 55, "." * 51, "i" + "." * 300 + "j"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = left_by_every_window(docs)
    assert expected[1, b"cd"] == 1
    assert left_by_operator(docs.coalesce(1)) == left_by_operator(docs.repartition(8)) == expected


def test_texts_without_an_id_are_told_apart(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = word(90)
    texts = [word(rng.randint(1, 400)) + passage[rng.randint(0, 30) :] + word(rng.randint(1, 40)) for _ in range(3000)]
    rows = [(1, passage), (2, texts[0]), (2, texts[1]), *((None, text) for text in [*texts, *texts[:1] * 40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert left_by_operator(docs) == left_by_every_window(docs)


def test_personal_data_matches_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.c%d@e.f x", "1.2.3.4.5.6.7.8 300.1.1.1", "é𝄞 +1 (803) 555-5351, 4539 1488 0343 6467", None, "", "44539148803436467"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [tuple(span) for span in row.base] for row in personal_data.personal_data(rows).collect()}
    assert found == {
        0: [("email", 0, 5), ("email", 5, 11)],
        1: [("ip", 0, 7), ("ip", 8, 15)],
        2: [("card", 22, 41), ("phone", 3, 20)],
        3: [],
        4: [],
        5: [],
    }
    masked = {row.doc_id: row.text for row in personal_data.without_personal_data(rows).collect()}
    assert masked[2] == "é𝄞 <phone>, <card>" and masked[3] is None


def test_votes_that_agree_count_as_reliable():
    belief = personal_data.reliabilities([((1, 1, 1), 50), ((0, 0, 0), 200), ((1, 1, 0), 10), ((0, 0, 1), 10)])
    assert belief[1, 1, 1] > belief[1, 1, 0] > 0.9 > 0.1 > belief[0, 0, 1] > belief[0, 0, 0]


def test_classifier_tells_both_faults_on_unseen_documents(spark):
    # Made up for the test: every fifth text holds insults, every seventh is cluttered with symbols.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
    rows = []
    for k in range(1500):
        text = rng.choices(words, k=rng.randint(30, 300))
        if k % 5 == 0:
            text[3:3] = rng.sample(["zounds", "zwretch", "zrogue", "zknave"], k=3)
        if k % 7 == 0:
            text = [f"{word}$$$" for word in text]
        rows.append((k, " ".join(text), f"s{k % 3}", "xx", int(k % 7 != 0), int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int, toxic int")
    docs = table.drop("quality", "toxic").union(spark.createDataFrame([(None, None, None, None), (-1, "", None, "xx")], table.schema[:4]))
    labels = table.where("doc_id < 1000").select("doc_id", "quality", "toxic")
    judged = {row.doc_id: row.kept for row in quality_classifier.judged_documents(docs, labels).collect()}
    assert len(judged) == 1502
    unseen = [judged[k] == (k % 5 != 0 and k % 7 != 0) for k in range(1000, 1500)]
    assert sum(unseen) >= 490
    assert quality_classifier.judged_documents(docs, labels.limit(0)).where("not kept").isEmpty()


def test_sparse_sites_shrink_by_what_sites_differ(spark):
    # Made up for the test: site means differ by 0.1 and rows of a site by 0.3, so one row tells a tenth of its site.
    rng = np.random.default_rng(8)
    level = rng.normal(0.5, 0.1, 400)
    rows = [(f"s{k}", f"p{n % 2}", float(rng.normal(level[k], 0.3))) for k in range(400) for n in range(60)]
    table = spark.createDataFrame([*rows, ("sparse", None, 1.5), (None, None, 0.5)], "source string, lang string, text_good double")
    found, overall = quality_classifier.site_posteriors(table, "source", "lang")
    means = {(row.site, row.path): row.path_good for row in found.collect()}
    assert len(means) == 802 and abs(overall - level.mean()) < 0.01
    assert 0.05 < (means["sparse", None] - overall) / (1.5 - overall) < 0.15
    assert np.mean([abs(means[f"s{k}", "p0"] - level[k]) for k in range(400)]) < 0.04  # the plain means miss by 0.031 to 0.044

    alike = table.withColumn("text_good", F.lit(0.25))
    same, overall = quality_classifier.site_posteriors(alike, "source", "lang")
    assert overall == pytest.approx(0.25) and same.where("abs(path_good - 0.25) > 1e-9").isEmpty()


def plain_verdict(url: str | None, rules: dict[str, str]) -> tuple:
    """Host, path, longest fitting rule and verdict, by trying every rule."""
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for rule in rules:
        name, slash, start = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + start):
            fitting.append(rule)
    best = max(fitting, key=len, default=None)
    return host, path, best, rules.get(best, "allow")


def test_urls_match_a_plain_rule_search(spark):
    rng = random.Random(4)
    part = lambda: rng.choice(["a", "b", "com", "net", "É", "X"])
    urls = [None, "", "x.com/", "ftp://org", "://", "http://com/", "http://a.com?b/a", "http://b://a.com/", "http://a.com./a", "http://a\n.com/a\nb"]
    for _ in range(600):
        host, path = (mark.join(part() for _ in range(rng.randint(1, 4))) for mark in "./")
        urls.append(f"http://{host}{rng.choice(['', '/', '/' + path, '?q', '/' + path + '#t'])}")
    names = {".".join(part().lower() for _ in range(rng.randint(1, 3))) + "/" + rng.choice(["", "a", "a/", "b/c", "com/"]) for _ in range(80)}
    rules = {rule: rng.choice(["allow", "block"]) for rule in sorted(names)}
    pages = spark.createDataFrame([(url, "own", "own") for url in urls], "url string, keys string, rule string")
    for some in (rules, dict(url_rules.RULES), {}):
        table = spark.createDataFrame([*some.items(), (None, "block")], "rule string, verdict string")
        found = url_rules.judged_urls(pages, table)
        assert found.columns == ["url", "keys", "host", "path", "rule", "verdict"]
        assert Counter(map(tuple, found.drop("keys").collect())) == Counter((url, *plain_verdict(url, some)) for url in urls)
    assert url_rules.judged_urls(pages.limit(0), table).isEmpty()


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(50_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 50 == 0).alias("listed"))
    cascade = url_rules.Cascade(universe.where("listed"), universe.select("key"))
    assert len(cascade.levels.value) > 2
    assert universe.where(cascade.has(F.array("key"))[0] != F.col("listed")).isEmpty()


def test_repeated_words_cover_every_window(spark):
    words = "a b c d e f g h i a b c d e f g h j a b c d e f g h i k"
    rows = spark.createDataFrame([(0, words + "\nx\nx\n\n"), (1, None), (2, "a a a a a a a a a a")], "doc_id long, text string")
    found = {row.doc_id: (row.n_words, row.n_repeat_words, row.n_dup_lines) for row in quality_rules.measured(rows).collect()}
    assert found == {0: (30, 26, 1), 1: (0, 0, 0), 2: (10, 10, 0)}


def test_cutoffs_spare_good_documents(spark):
    rows = [(k, "en", 0.9 if k % 10 == 0 else 0.0) for k in range(20_000)]
    zeros = {name: F.lit(0.0) for name in quality_rules.MEASURES if name != "symbols"}
    measures = spark.createDataFrame(rows, "doc_id long, lang string, symbols double").withColumns(zeros)
    labels = measures.select("doc_id", F.when(F.col("symbols") > 0, 0).otherwise(1).alias("quality"))
    (limit,) = quality_rules.cutoffs(measures, labels).collect()
    assert 0 < limit.most_symbols <= 0.9 and limit.most_capitals is None
    assert quality_rules.cutoffs(measures.limit(50), labels).isEmpty()  # too few labels to promise anything


def test_more_languages_ask_for_more_labels(spark):
    rows = [(k, "en", 0.9 if k < 30 else 0.0) for k in range(830)]
    rows += [(1000 + k, f"l{k}", 0.0) for k in range(100)]
    zeros = {name: F.lit(0.0) for name in quality_rules.MEASURES if name != "symbols"}
    measures = spark.createDataFrame(rows, "doc_id long, lang string, symbols double").withColumns(zeros)
    labels = measures.select("doc_id", F.when(F.col("symbols") > 0, 0).otherwise(1).alias("quality"))
    assert quality_rules.cutoffs(measures.where("lang = 'en'"), labels).count() == 1
    assert quality_rules.cutoffs(measures, labels).isEmpty()  # 800 good ones are too few for 101 languages


def test_benchmark_items_are_found_by_containment(spark, docs):
    long = next(row.text for row in docs.collect() if row.text and len(row.text.split()) > 60)
    items = [(1, " ".join(long.split()[10:40]).upper()), (2, "not in any text at all here"), (3, None), (4, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    expected = {
        row.text
        for row in docs.collect()
        if 100 * len(shingle_set(row.text) & shingle_set(items.first().text)) >= 75 * len(shingle_set(items.first().text))
    }
    found = docs.withColumn("text_key", F.md5("text")).join(decontamination.contaminated(docs, items), "text_key")
    assert {row.text for row in found.collect()} == expected
    assert decontamination.without_benchmark_texts(docs, items).count() == sum(row.text not in expected for row in docs.collect())


def test_short_items_and_items_without_an_id_are_found(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(60)]
    long = [rng.choices(words, k=rng.randint(3, 400)) for _ in range(60)]
    cut = lambda k, size: " ".join(long[k][7 : 7 + size]) if len(long[k]) > 7 + size else "none here"
    items = [(1, cut(0, 3).upper()), (None, cut(1, 30)), (None, cut(2, 4)), (3, cut(3, 2)), (4, cut(3, 2)), (5, "zz"), (6, cut(4, 5)), (7, None), (8, " "), (1, cut(0, 3).upper())]
    docs = spark.createDataFrame([(k, " ".join(text), "own", "own") for k, text in enumerate(long)] + [(60, None, "own", "own")], "doc_id long, text string, text_key string, item_key string")
    expected = set()
    for item_id, item in items:
        wanted = (item or "").lower().split()
        width = min(5, len(wanted))
        runs = lambda text: {tuple(text[k : k + width]) for k in range(len(text) - width + 1)}
        expected |= {(" ".join(text), item_id) for text in long if width and 100 * len(runs(text) & runs(wanted)) >= 75 * len(runs(wanted))}
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = docs.select("text", F.md5("text").alias("text_key"))
    found = decontamination.contaminated(docs, table).join(texts, "text_key")
    assert Counter((row.text, row.item_id) for row in found.collect()) == Counter(expected)
    assert {item_id for _, item_id in expected} == {1, None, 3, 4, 6}
    left = decontamination.without_benchmark_texts(docs, table)
    assert left.columns == docs.columns and {row.text_key for row in left.collect()} == {"own"}
    assert {row.text for row in left.collect()} == {" ".join(text) for text in long} - {text for text, _ in expected} | {None}


def test_mix_meets_targets(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 97 as int)) as text", "nullif(concat('s', id % 3), 's2') as source")
    planned = mixing.planned_copies(rows)
    for row in planned.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.02) and row.most <= 2
    assert planned.exceptAll(mixing.planned_copies(rows.repartition(5))).isEmpty()
    assert mixing.mixed(rows).count() == planned.agg(F.sum("copies")).first()[0]


def test_archive_round_trip(spark):
    pages = [(1, "http://b.a.com/x", "<p>é"), (2, "http://a.com/", "<p>é"), (3, None, None), (4, "http://z.org/\n1", ""), (5, "http://c.a.com/", "own")]
    directory = captures.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    found = {row.page_id: (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in captures.read_archive(directory).collect()}
    assert found == {
        1: (5, digest("<p>é"), "revisit", 2),
        2: (5, digest("<p>é"), "response", None),
        3: (0, digest(""), "revisit", 4),
        4: (0, digest(""), "response", None),
        5: (3, digest("own"), "response", None),
    }
    assert {row.page_id for row in captures.read_archive(directory, "com,a", "com,b").collect()} == {1, 2, 5}


def test_records_have_the_headers_that_the_format_requires():
    row = {"page_id": 7, "url": "http://a.com/", "html": "é", "sha1": hashlib.sha1("é".encode()).hexdigest(), "refers_to": None}
    for refers_to in (None, 9):
        records = [captures._record(row | {"refers_to": refers_to}) for _ in range(2)]
        head, _, rest = records[0].partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"]) and records[0] != records[1]
        assert ("WARC-Profile" in headers) == (headers["WARC-Type"] == "revisit") == (refers_to is not None)
        assert len(rest) == int(headers["Content-Length"]) + 4
        assert captures._parsed(records[0])["refers_to"] == refers_to


def test_every_copy_of_a_page_is_read_back(spark):
    rng = random.Random(4)
    urls = ["http://a.com/", "https://B.a.com/x?y", None, "", "no url", "http://a.com:80/é\t"]
    pages = [(rng.choice([None, *range(40)]), rng.choice(urls), rng.choice([None, "", "<p>", "é" * 400_000, *map(str, range(9))]), "own") for _ in range(120)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, key string")
    largest = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    expected = Counter()
    for page_id, _, html, _ in pages:
        first = largest.get(html or "")
        refers_to = None if page_id == first else first
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        expected[page_id, len((html or "").encode()), digest, "response" if refers_to is None else "revisit", refers_to] += 1
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(map(tuple, captures.read_archive(captures.write_archive(table)).select(columns).collect())) == expected
    assert captures.read_archive(captures.write_archive(table.limit(0))).isEmpty()


def test_empty_tables_give_empty_results(spark, docs):
    empty, items = docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        near_duplicates.near_duplicates(empty),
        repeated_passages.remove_repeated_passages(empty),
        personal_data.personal_data(empty),
        quality_rules.judged_quality(empty, labels),
        decontamination.contaminated(empty, items),
        mixing.planned_copies(empty.select("doc_id", "text", "source")),
    ):
        assert result.isEmpty()


def test_pipeline_keeps_columns_with_clashing_names(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "q w e r t y")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == docs.columns and result.count() > 10
    assert {(row.rest, row.size, row.node, row.none) for row in result.collect()} == {("r", "s", "n", "0")}


def test_words_split_at_ascii_space_only(spark):
    (row,) = spark.createDataFrame([("a b\x0bc",)], "text string").select(columns.words(F.col("text")).alias("words")).collect()
    assert row.words == ["a b", "c"]
