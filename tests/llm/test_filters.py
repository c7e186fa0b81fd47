"""License notices, URL verdicts, secrets, toxicity and neighbours on small made-up rows."""

from __future__ import annotations

import random
import string

import numpy as np
from pyspark.sql import functions as F

from keelson.llm import licenses, neighbours, secrets, toxicity, url_filter


def test_templates_accept_options_but_no_other_wording(spark):
    template = licenses.compile_template("used under [the] terms of {name:2} only")
    accepts = lambda text: template.length_at(text.split(), 0)
    assert [accepts(x) for x in ("used under terms of a only", "used under the terms of a b only now")] == [6, 8]
    assert [accepts(x) for x in ("used under terms of only", "used under all terms of a only", "used under terms of a b c only")] == [0, 0, 0]


def test_notices_with_places(spark):
    texts = ["É CC-BY, cc by; All rights reserved.", None, "", "Released under the MIT License. " * 2, "all rights"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.license_notices(df).collect()}
    assert [(n.label, n.first_word, texts[0][n.start : n.end]) for n in got[0].notices] == [
        ("cc-by", 1, "CC-BY"),
        ("cc-by", 3, "cc by"),
        ("reserved", 5, "All rights reserved"),
    ]
    assert [n.label for n in got[3].notices] == ["mit", "mit"]
    assert [len(got[i].notices) for i in (1, 2, 4)] == [0, 0, 0]


def test_notices_behind_letters_with_white_space_bytes():
    text = "Хорошо à\u00a0la Рама: CC BY"
    found = licenses.find_notices(text.encode(), licenses.PHRASES, {})
    assert found["n_words"] == 5
    assert [(n["first_word"], text[n["start"] : n["end"]]) for n in found["notices"]] == [(3, "CC BY")]


def test_only_whole_license_texts_get_their_label():
    compiled = {label: licenses.compile_template(markup) for label, markup in licenses.TEMPLATES.items()}
    labels = lambda text: [n["label"] for n in licenses.find_notices(text.encode(), {}, compiled)["notices"]]
    mit = licenses.TEMPLATES["mit-text"].replace("[including the next paragraph] ", "")
    assert labels(mit) == ["mit-text"]
    assert labels(mit.replace("the software is provided", "the software shall be used for good the software is provided")) == ["mit-opening"]
    bsd = licenses.TEMPLATES["bsd-text"].replace("[", "").replace("]", "").replace("{holder:12}", "the company")
    bsd = bsd.replace("{holders:12}", "the copyright holders")
    assert labels(bsd) == ["bsd-text"]
    assert labels(bsd.replace("source code must", "source code may")) == ["bsd-opening"]


def test_rules_and_reputation(spark):
    urls = {
        "http://a.Example.ORG/es/1": ("example.org/es/", "block"),
        "http://example.org/en/12?x": ("example.org/en/1", "block"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://org": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert got == dict(enumerate(urls.values()))
    # A host whose labelled pages were all blocked is blocked elsewhere too; its quiet neighbour is not.
    pages = [(i, f"http://{host}.example.net/{i}", host == "bad" if i < 40 else None) for host in ("bad", "good") for i in range(50)]
    judged = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, spam boolean"), rules=[("allow", "org", "/")], blocked_label=F.col("spam")
    )
    assert {(r.host, r.verdict) for r in judged.collect()} == {("bad.example.net", "block"), ("good.example.net", "allow")}


def test_secret_patterns_and_masking(spark):
    # Credentials made up for the test.
    text = 'É Token = "abcdef1" secret: ab AKIA' + "Q" * 16 + " " + "0a" * 12
    assert [(text[a:b], kind) for a, b, kind in secrets.pattern_spans(text)] == [
        ('Token = "abcdef1', "assign"),
        ("AKIA" + "Q" * 16, "access"),
        ("0a" * 12, "hex"),
    ]
    df = spark.createDataFrame([(text,), (None,), ("",)], "text string").withColumn("spans", secrets.secret_spans(F.col("text"), None))
    got = [r[0] for r in df.select(secrets.masked(F.col("text"), F.col("spans"))).collect()]
    assert got == ['É [secret]" secret: ab [secret] [secret]', None, ""]


def test_network_tells_made_up_keys_from_long_words(spark):
    random.seed(3)
    key = lambda: "key=" + "".join(random.choices("0123456789abcdefXYZ", k=30))
    parts = "ing ent ation er un th or qua ly mis pro Ver kom isch bl d".split()
    word = lambda: random.choice(["the ", "and so ", "It was "]) + "".join(random.choices(parts, k=8))
    texts = [f() for _ in range(300) for f in (key, word)]
    seen = [secrets.windows(x, (x.rfind(" ") + 1 or 4, len(x)))[0] for x in texts]
    network = secrets.train_network(seen[:400], [True, False] * 200)
    right = (network.probability(seen[400:]) >= network.threshold) == ([True, False] * 100)
    assert right.mean() > 0.95
    assert secrets.train_network(seen[:4], [True] * 4) is None

    # Keys of another look, behind words that no finding had; patterns' own spans stay.
    other = ["bearer " + "".join(random.choices(string.ascii_letters + string.digits, k=36)) for _ in range(50)]
    rows = [(i, f"É {text} token=abc123 {word()}") for i, text in enumerate(other)]
    df = spark.createDataFrame(rows, "id long, text string").select("text", secrets.secret_spans(F.col("text"), network).alias("spans"))
    found = [[(r.text[s.start : s.end], s.kind) for s in r.spans] for r in df.collect()]
    assert all(spans[-1] == ("token=abc123", "assign") for spans in found)
    learned = [text for spans in found for text, kind in spans if kind == "learned"]
    assert len(learned) >= 35 and {f"bearer {key}" for key in learned} <= set(other)


def test_toxicity_sees_through_disguises(spark):
    random.seed(4)
    plain = ["the", "house", "stands", "near", "water", "and", "trees", "grow", "idea", "riot", "into", "dim"]
    sentence = lambda *more: " ".join([*random.choices(plain, k=20), *more])
    rows = [(i, sentence(random.choice(["idiot", "moron"])) if i % 4 == 0 else sentence(), int(i % 4 == 0)) for i in range(400)]
    rows += [(500, None, None), (501, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    asked = [sentence("1d10t", "m0r0n"), sentence("i d i o t"), sentence("idiooot m-o-r-o-n"), sentence(), None, ""]
    scored = spark.createDataFrame(list(enumerate(asked)), "id long, text string").select("id", toxicity.toxicity(F.col("text"), model))
    assert [x[1] >= 0.5 for x in sorted(scored.collect())] == [True, True, True, False, False, False]
    assert toxicity.train_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic").limit(0)) is None


def test_short_disguises_are_restored(spark):
    # Insults made up for the test.
    docs = spark.createDataFrame([("you ass and that house stands near an ass",)], "text string")
    restorer = toxicity.Restorer(toxicity.letter_model(docs))
    for text in ("a$$", "@$$", "455", "a s s", "a  s\ts", "@ $ $", "(a$$)"):
        assert "ass" in restorer.words(text), text
    assert "house" in restorer.words("house!!") and restorer.words("2026 ...") == set()


def test_neighbours_match_brute_force_with_copies_and_unusable_vectors(spark):
    random_values = np.random.default_rng(5)
    vectors = random_values.normal(size=(150, 8)).astype(np.float32)
    vectors[20:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 25 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == [0, 25, 50, 75, 100, 125]
    for query, near in found.items():
        gaps = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(150), gaps)) if i != query]
        assert near == order[:10]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_in_a_large_dense_group(spark):
    random_values = np.random.default_rng(7)
    centre, noise = random_values.normal(size=16), random_values.normal(size=(9000, 16))
    vectors = np.concatenate([centre + 1e-4 * noise, random_values.normal(size=(3000, 16))]).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 200 == 0).collect()
    right = 0
    for query in range(0, 12000, 200):
        gaps = ((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1)
        right += len({*np.argsort(gaps)[1:11].tolist()} & {r.vec_id for r in got if r.query_id == query})
    assert right >= 0.95 * 600


def test_repeated_queries_and_ids_with_two_vectors_get_ten_neighbours_each(spark):
    random_values = np.random.default_rng(9)
    vectors = random_values.normal(size=(2500, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[0]] * 3 + [rows[12]] * 2 + [(500, vectors[7].tolist()), (1000, vectors[1000].tolist()), (3000, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 500 == 0).collect()
    distinct = sorted({(i, tuple(v)) for i, v in rows})
    ids, values = np.array([i for i, _ in distinct]), np.array([v for _, v in distinct])
    want = []
    for query, own in distinct:
        if query % 500 == 0:
            gaps = np.where(ids == query, np.inf, np.sqrt(((values - own) ** 2).sum(axis=1)))
            want += [(query, rank, int(ids[i]), round(gaps[i], 9)) for rank, i in enumerate(np.lexsort((ids, gaps))[:10], 1)]
    found = sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in got)
    assert len(found) == len(want) == 70 and len({*found} & {*want}) >= 68  # the search is approximate


def test_all_findings_train_the_network(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 150)
    random.seed(5)
    # Keys and words are made up for the test.
    key = lambda: "key=" + "".join(random.choices("0123456789abcdefXYZ", k=30))
    word = lambda: "and so " + "".join(random.choices("ing ent ation er un th or qua ly mis pro".split(), k=9))
    rows = [(text, text.startswith("key=")) for text in [key() for _ in range(100)] + [word() for _ in range(700)]]
    rows = [(secrets.windows(text, (text.rfind(" ") + 1 or 4, len(text)))[0], secret) for text, secret in rows]
    findings = spark.createDataFrame(rows, "window binary, secret boolean")
    shares = secrets._shares(findings, {True: 1, False: 5}).collect()
    assert sorted(bytes(r.window) for r in shares if not r.secret) == sorted(x for x, secret in rows if not secret)
    for share in range(5):
        assert sorted(bytes(r.window) for r in shares if r.secret and r.share == share) == sorted(x for x, secret in rows if secret)
    network = secrets.network_from(findings)
    right = (network.probability([x for x, _ in rows]) >= network.threshold) == [secret for _, secret in rows]
    assert right.mean() > 0.95
