"""Each operator against a plain version on small rows made up for the test, odd ones included."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from lotline.llm import credentials, language, licenses
from lotline.llm import near_duplicates as near
from lotline.llm.contamination import contaminated_documents
from lotline.llm.exact_duplicates import exact_duplicates
from lotline.llm.license_texts import TEMPLATES
from lotline.llm.near_duplicates import near_duplicates
from lotline.llm.pieces import encode_texts, load_pieces
from lotline.llm.queries import piece_model
from lotline.llm.repeats import remove_repeats
from lotline.llm.sharding import shard_documents

LONG = " ".join(f"word{i % 97}x{i}" for i in range(3000))
BASE = [f"term{i}" for i in range(60)]
TEXTS = [
    None, "", " \n ", "one", "One two", "É é É", LONG, LONG, " ".join(BASE), " ".join(BASE[:-1]), " ".join(BASE[3:]),
    " ".join(BASE[:40]), "a " * 400, "a " * 300, "tail " + " ".join(BASE[10:30]) + " end", "x" * 5000,
    'Under the MIT License. token = "a1b2c3d4e5f6a1b2c3d4e5f6"', "tab\tand  two spaces 漢字 \u0001",
]
ROWS = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "one", None), (3, "one", "other")]
SCHEMA = "doc_id long, text string, n_words string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates_keep_one_row_of_each_text(docs):
    rows = exact_duplicates(docs).collect()
    texts = {t or "" for _, t, _ in ROWS}
    assert sum(r.kept for r in rows) == len(texts) == len({r.text_sha256 for r in rows})
    group = [r for r in rows if r.text_sha256 == hashlib.sha256(b"one").hexdigest()]
    assert {r.keep_id for r in group} == {3} and {r.group_size for r in group} == {3}


def test_near_duplicates_match_all_pairs(spark):
    variants = [(i, " ".join(BASE[:i % 7] + ["new"] * (i % 3) + BASE[i % 11 :]), None) for i in range(60)]
    rows = variants + [(100 + i, t, None) for i, t in enumerate(TEXTS)]
    sets = {}
    for i, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    # With a share of 1, every shingle is dealt out and counted.
    for share in (0.001, 1.0):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), common_share=share).collect()}
        assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_shards_are_gapless_and_only_grow_into_the_new_one(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "cast(id as string) text")
    rows = shard_documents(docs, 7, rows_per_block=50).collect()
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    assert 450 < sum(r.grown_shard == 7 for r in rows) < 800


def test_contamination_matches_a_scan(docs):
    items = docs.sparkSession.createDataFrame(
        [("a", " ".join(BASE[5:25])), ("b", "One"), ("c", None), ("d", "!"), ("b2", "one")], "item_id string, text string"
    )
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in items.collect():
        w = word.findall((r.text or "").translate(FOLD))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(r.item_id)
    want = []
    for i, t, _ in ROWS:
        w, hit, found = word.findall((t or "").translate(FOLD)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        want.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, contaminated_documents(docs, items).collect()), key=str) == sorted(want, key=str)


def test_repeats_match_a_scan(docs):
    rows = [(i if i is not None else 1 << 62, i, (t or "").encode()) for i, t, _ in ROWS]
    first = {}
    for i, _, t in rows:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], i))
    want = []
    for i, own, t in rows:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        want.append((own, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=str) == sorted(want, key=str)


def test_pieces_read_back_whether_units_are_kept_or_forgotten(docs):
    docs = docs.coalesce(1)
    whole, part = (
        {(r.doc_id, tuple(r.piece_ids), r.round_trip) for r in encode_texts(docs.union(docs), piece_model(), units_kept=n).collect()}
        for n in (1_000_000, 20)
    )
    assert whole == part and all(same for _, _, same in whole)


def test_pieces_match_a_pass_over_the_whole_text(spark):
    pieces = load_pieces(piece_model())
    known = {t: (pieces.scores[i], i) for i, t in enumerate(pieces.texts) if t}
    code = "def f(x):\n        if x:\n\t\treturn  'a.b'  # it's 1,000.00 www.example.com/index.html\n\n\n" + " " * 7 + "x = [[0]]" + " " * 100
    texts = [*(t for t in TEXTS if t), code, " " * 7, "a" + " " * 33 + "b", "漢字かな交じり文" * 20, "abcDEF123" * 40, "=" * 200, "Привет,  мир…"]
    want = []
    for text in texts:
        best = [(0.0, [])]
        paths = [None] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            ways = [(best[end - k][0] + known[text[end - k : end]][0], -k) for k in range(1, min(end, pieces.longest) + 1) if text[end - k : end] in known]
            score, k = max(ways, default=(best[end - 1][0] - 30, -1))
            best.append((score, None))
            paths[end] = -k
        ids, end = [], len(text)
        while end:
            piece = text[end - paths[end] : end]
            ids = ([known[piece][1]] if piece in known else [int(pieces.byte_ids[b]) for b in piece.encode()]) + ids
            end -= paths[end]
        want.append(ids)
    got = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), piece_model()).orderBy("doc_id").collect()
    assert [r.piece_ids for r in got] == want and all(r.round_trip for r in got)
    assert len(want[len(texts) - 6]) < 7  # a run of seven spaces


def test_languages_of_held_out_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").withColumn("test", language.held_out(language.F.col("doc_id")))
    found = language.predict_language(docs.where("test"), language.train_prototypes(docs.where("not test")))
    right = found.join(docs, "doc_id").selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.97


def test_few_labels_among_many_rows_all_train(spark):
    labelled = spark.createDataFrame([(f"{w} wort{w}", k) for k in ("de", "xx") for w in "abcdefgh"], "text string, lang string")
    many = labelled.union(spark.range(1_000_000).selectExpr("'text'", "cast(null as string)"))
    few, more = language.train_prototypes(labelled), language.train_prototypes(many)
    assert list(few) == list(more) == ["de", "xx"]
    assert all(abs(few[k] - more[k]).max() < 1e-6 for k in few)


def test_without_labels_only_texts_without_letters_are_dropped(spark, docs):
    rows = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "").collect()
    want = [i for i, t, _ in ROWS if any(map(str.isalpha, t or ""))]
    assert sorted((r.doc_id for r in kept), key=str) == sorted(want, key=str)


def test_weak_parts_of_credentials_need_each_other():
    key, login = "Zx9" * 12, "user=somebody"  # made up for the test
    assert credentials.scan_text(key)[4] == credentials.scan_text(login)[4] == ""
    assert credentials.scan_text(f"{login} {key}")[4] == "login:0:13,key:14:50"
    assert credentials.scan_text(f"{login}\n\n{key}")[4] == ""
    assert credentials.scan_text("password: token:abcdefgh")[:3] == (0, 0, 0)


@pytest.mark.parametrize("key", ["7dK" * 12, "X9z" * 12, "A7" * 16, "Zx9" * 300, "x" * 500 + "1=="])  # made up for the test
def test_keys_of_any_length_and_order_are_found(key):
    assert credentials.scan_text(f"user=somebody {key}")[4] == f"login:0:13,key:14:{14 + len(key)}"


def test_runs_without_a_letter_or_a_digit_are_no_keys():
    assert credentials.scan_text(f"user=somebody {'1234567/' * 5} {'abcdWXYZ' * 5}")[4] == ""


def test_licences_are_found_with_words_missing(spark):
    notice = TEMPLATES[0][1].split()
    texts = [" ".join(notice), " ".join(w for k, w in enumerate(notice) if k % 8), " ".join(notice[:12])]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "mit", ""]


def test_licence_blocks_match_a_scan_of_all_blocks(spark):
    dice = random.Random(8)
    templates = [("x", "one two three four five six two"), ("y", "six seven eight, nine!"), ("x", "alpha beta gamma delta epsilon"), ("none", " - ")]
    pool = " ".join(t for _l, t in templates).replace("-", "").split() + ["other"] * 12
    texts = [" ".join(dice.choice(pool) for _ in range(120)) for _ in range(100)] + [" ".join(t for _l, t in templates) + " under the MIT license", "", None]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates=templates, threshold=0.8).collect()
    found = 0
    for r in rows:
        w, want = fold(texts[r.doc_id]), []
        for label, text in templates:
            own = fold(text)
            covered = {}
            for k in range(len(w)):
                share = len(set(w[k : k + len(own)]) & set(own)) / max(1, len(set(own)))
                if own and share >= 0.8 - 1e-9 and w[k] in own:
                    last = max(i for i in range(k, min(k + len(own), len(w))) if w[i] in own)
                    covered[(k, last + 1)] = share
            runs = []
            for (start, end), share in sorted(covered.items()):
                if runs and start < runs[-1][1]:
                    runs[-1] = (runs[-1][0], max(end, runs[-1][1]), label, max(share, runs[-1][3]))
                else:
                    runs.append((start, end, label, share))
            want += runs
        assert [(b.first_word, b.end_word, b.label, b.share) for b in r.blocks] == sorted(want)
        base = [k for k in range(len(w)) if w[k : k + 4] == ["under", "the", "mit", "license"]]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(base), min(base, default=None), max(base, default=None))
        assert r.labels == ",".join(sorted({x[2] for x in want} | ({"mit"} if base else set())))
        found += len(want)
    assert found > 20


def test_credentials_equal_a_plain_version():
    dice = random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ": ", "=", " ", '"', "'", "AKIA", "ABCDEF0123456789", "AKIA12", "\n", "hunter",
             "0123abcd", "deadbeef" * 3, "é", "x.y/z-", "passwd"]  # made up for the test
    for _ in range(3000):
        text = "".join(dice.choice(parts) for _ in range(dice.randrange(30)))
        spans = []
        for kind, pattern, least in (
            ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
            ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24),
        ):
            spans += [(m.start(), ("assign", "access", "hex").index(kind), kind, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[1]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        *counts, digest, every = credentials.scan_text(text)
        assert counts == [sum(s[2] == k for s in spans) for k in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(base).encode()).hexdigest() and set(base) <= set(every.split(",")) | {""}


@pytest.mark.parametrize("run", ["a", "a.", "A1", "0a", "=", "user=", "\n ", "http://a", "token "])
def test_long_runs_are_scanned_in_one_pass(run):
    text = run * (1_000_000 // len(run)) + " me@example.test"  # made up for the test
    began = time.process_time()
    credentials.scan_text(text)
    assert time.process_time() - began < 5


def test_keys_after_an_equals_sign_and_logins_in_any_case():
    key = "Zx9" * 12  # made up for the test
    assert credentials.scan_text(f"Username: somebody KEY={key}")[4] == "login:0:18,key:23:59"
    assert credentials.scan_text(f"account={key}")[4] == ""


def test_languages_beyond_the_kept_letters(spark):
    first, second = ("".join(chr(start + k * 7 % 40) + " " * (k % 5 == 0) for k in range(300)) for start in (0x4E20, 0x5E20))
    assert 0x4E20 % 4096 == 0x5E20 % 4096 == 0xE20  # the same remainder
    docs = spark.createDataFrame([(0, first, "a"), (1, second, "b"), (2, first[50:], None), (3, second[50:], None)], "doc_id long, text string, lang string")
    found = language.predict_language(docs, language.train_prototypes(docs))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "a", 1: "b", 2: "a", 3: "b"}


def test_long_texts_are_dealt_one_at_a_time(spark):
    texts = spark.range(3, numPartitions=1).selectExpr("concat_ws(' ', sequence(id * 1000000, id * 1000000 + 500000)) text")
    none = np.zeros(0, np.uint64)
    blocks = near._deal(texts, 5, 1, none, none.astype(np.uint8))
    assert [len(r["counts"]) // 4 for r in blocks.collect()] == [1, 1, 1]


def test_sketches_rule_out_sets_too_far_apart_and_never_a_link(spark):
    rng = np.random.default_rng(3)
    rows = []
    for apart in range(0, 80, 4):
        both, a, b = np.split(rng.integers(1, 1 << 63, 160, dtype=np.uint64), [160 - apart, 160 - apart // 2])
        one, other = np.append(both, a), np.append(both, b)
        rows.append((apart, len(one), len(other), len(one), len(other), near.sketch(one), near.sketch(other)))
    columns = "apart int, n_a int, n_b int, shared_a int, shared_b int, sketch_a array<long>, sketch_b array<long>"
    kept = {r["apart"] for r in spark.createDataFrame(rows, columns).where(near._alike(80)).collect()}
    # Of 160 - apart / 2 shingles each, 160 - apart are common.
    linked = {apart for apart in range(0, 80, 4) if 100 * (160 - apart) >= 80 * 160}
    assert linked <= kept and max(kept) < 50
