"""The corpus operators against plain Python over small tables.

Texts, credentials and personal data in this module are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from clickrank.llm import (
    char_tagger,
    line_dedup,
    merkle,
    mixing,
    personal_data,
    quality_knn,
    quality_rules,
    secret_scan,
    sentencepieces,
    simhash,
    token_counts,
)
from tests.conftest import tables_dir

SPACE = "\t\n\x0b\x0c\r "


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request, spark):
    folder = tables_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    return folder, [tuple(r) for r in rows]


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def _lower(text):
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text)


def _same(got, want):
    assert Counter(map(tuple, got)) == Counter(want)


def test_shared_lines(spark, corpus):
    folder, docs = corpus
    key = lambda line: _lower(line.strip(SPACE))
    first, n = {}, defaultdict(set)
    for doc_id, text, _ in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
                n[key(line)].add(doc_id)
    want = []
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(n.get(key(x), ())) < 2 or first[key(x)] == doc_id]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        want.append((doc_id, len(lines), len(lines) - len(kept), digest))
    _same(line_dedup.shared_line_report(spark, folder).collect(), want)


def _fingerprint(text):
    words = _words(_lower(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, corpus):
    folder, docs = corpus
    prints = [(d, _fingerprint(t)) for d, t, _ in docs]
    left, component = {fp for _, fp in prints}, {}
    ids = defaultdict(list)
    for d, fp in prints:
        ids[fp] += [d] if d is not None else []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            group.add(at := todo.pop())
            near = {x for x in left if (x ^ at).bit_count() <= 3}
            left -= near
            todo += near
        name = min((i for fp in group for i in ids[fp]), default=None)
        component |= dict.fromkeys(group, name)
    _same(simhash.near_duplicates(spark, folder).collect(), [(d, f"{fp:016x}", component[fp]) for d, fp in prints])


def test_fingerprints_three_bits_apart_are_linked(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(0, 1200, 2):
        a = rng.getrandbits(64)
        bits = rng.sample(range(64), 3 if i % 4 else 4)
        for j, fp in enumerate((a, a ^ sum(1 << b for b in bits))):
            rows.append((i + j, fp - (fp >> 63 << 64)))
            want[i + j] = i if i % 4 else i + j
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fp long")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_mixing(spark, corpus):
    folder, docs = corpus
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(_words(text))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, budget = {}, set(order), 1.5 * sum(sizes.values())
    while free:  # fix the sources that are above their limit, share the rest anew
        level = (budget - sum(target.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if s in above else level * weight[s] for s in above or free}
        free -= above or free
    source = {d: s for d, _, s in docs if d is not None}
    taken, plan = Counter(), mixing.mixing_plan(spark, folder).collect()
    assert len(plan) == len(docs)
    for r in plan:
        assert 0 <= r["taken"] <= 2 * r["size"]
        if r["doc_id"] is not None and len([1 for d, *_ in docs if d == r["doc_id"]]) == 1:
            assert r["source_size"] == sizes[source[r["doc_id"]]]
            assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
    for r in plan:
        taken[r["target"], r["source_size"]] += r["taken"]
    assert all(words == pytest.approx(goal, abs=1.01) for (goal, _), words in taken.items() if list(target.values()).count(goal) == 1)
    assert plan == mixing.mixing_plan(spark, folder).collect()


def test_curriculum_follows_the_schedule(spark):
    """A source that ramps down is used up earlier than one that ramps up."""
    rows = [(i, "ab"[i % 2], 10) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(docs, weights=(1, 1), ramps=(0.8, -0.8), share=1.0).select("source", F.explode("takes").alias("t"))
    early = {r["source"]: r["n"] for r in mixed.where("t.position < 0.5").groupBy("source").agg(F.count("*").alias("n")).collect()}
    # The demand of ramp r up to time 0.5 is 0.5 - r / 4.
    assert early["a"] == pytest.approx(2000 * 0.3, abs=3)
    assert early["b"] == pytest.approx(2000 * 0.7, abs=3)


def test_token_ids_keep_the_training_order(spark, tmp_path):
    """Also when the sorted files are read back in another order and some texts are encoded in chunks."""
    rows = [(i, "word " * (200_001 if i == 7 else 5 + i % 90), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    in_order = mixing.in_training_order(spark, docs, "")
    want = [r["doc_id"] for r in in_order.select("doc_id").collect()]
    in_order.write.parquet(f"{tmp_path}/sorted")
    got = sentencepieces.as_tokens(spark, spark.read.parquet(f"{tmp_path}/sorted"), "")
    assert [r["doc_id"] for r in got.orderBy("place").select("doc_id").collect()] == want


CONTRACT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m[0])) <= 19 and _luhn(re.sub("[ -]", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text, kinds):
    found = []
    for kind, name in enumerate(kinds):
        pattern, passes = CONTRACT[name]
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if passes(m)]
    return sorted(found)


def _snippets(rng, parts, n):
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_known_personal_data():
    rng = random.Random(1)
    parts = ["a@b.c", "@", ".", "x", " ", "-", "+", "1", "4111 1111 1111 1111", "+1 (040) 555-0631", "10.0.0.1", "256", "00", "é", "(", "%_"]
    for text in _snippets(rng, parts, 20_000):
        assert personal_data.known_spans(text) == _plain(text, personal_data.KINDS), text


def test_known_secrets():
    rng = random.Random(2)
    parts = ["token", "PASSWORD", "api_key", "=", ": ", '"', " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "beef", "secret", "ſ", ".", "Q"]
    for text in _snippets(rng, parts, 20_000):
        assert secret_scan.known_secrets(text) == _plain(text, secret_scan.KINDS[:3]), text


def test_tagger_gradient_and_learning():
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 5, (7, 3)), rng.integers(0, 3, (7, 3))
    model = char_tagger.train(codes, tags, 5, 3, units=4, epochs=1)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    _, gradient = model.loss_and_gradient(codes, tags)
    for name, weights in model.w.items():
        place, step = (0,) * weights.ndim, 1e-5
        weights[place] += step
        above = model.loss_and_gradient(codes, tags)[0]
        weights[place] -= 2 * step
        below = model.loss_and_gradient(codes, tags)[0]
        weights[place] += step
        assert gradient[name][place] == pytest.approx((above - below) / (2 * step), abs=1e-6)


def test_tags_are_the_best_of_all_sequences():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 5, (6, 20))
    model = char_tagger.train(codes, rng.integers(0, 3, (6, 20)), 5, 3, units=3, epochs=2)
    scores, move = model._emissions(codes)[0], model.w["move"]
    for text, tags in enumerate(model.decode(codes).T):
        worth = {
            s: sum(scores[t, text, k] for t, k in enumerate(s)) + sum(move[a, b] for a, b in itertools.pairwise(s))
            for s in itertools.product(range(3), repeat=6)
        }
        assert worth[tuple(tags.tolist())] == pytest.approx(max(worth.values()), abs=1e-5)


def test_tagger_finds_what_it_learned_across_windows():
    """The tagger alone finds nearly all numbers and addresses of texts it has not seen."""
    rng = random.Random(3)
    filler = "the of and in to was for on that with as by at from".split()

    def text():
        words = [rng.choice(filler) for _ in range(60)]
        words[rng.randrange(60)] = f"+1 ({rng.randrange(100, 999)}) 555-0{rng.randrange(100, 999)}"
        words[rng.randrange(60)] = f"{rng.choice(filler)}.{rng.choice(filler)}@{rng.choice(filler)}.example"
        return " ".join(words)

    model = personal_data.fit_tagger([w for _ in range(400) for w in personal_data.lessons(text())])
    known = found = 0
    for sample in (text() for _ in range(100)):
        starts = personal_data.window_starts(sample)
        tags = model.decode(personal_data._windows(personal_data.encode(sample), starts))
        spans = set(personal_data.known_spans(sample))
        known += len(spans)
        found += len(spans & set(personal_data.tagged_spans(sample, starts, tags)))
    assert found >= 0.9 * known


def test_addresses_written_out_are_found_in_plain_prose():
    """In texts without any digit or @, longer than several windows, and nowhere else in them."""
    rng = random.Random(6)
    names = "mara jonas petra emil ruth anton".split()
    filler = "the of and in to was for on that with as by at from dot".split()

    def text(at, dot):
        words = [rng.choice(filler) for _ in range(300)]
        place = rng.randrange(300)
        words[place] = f"{rng.choice(names)}.{rng.choice(names)}{at}{rng.choice(names)}{dot}example"
        start = len(" ".join(words[:place])) + bool(place)
        return " ".join(words), (start, 0, start + len(words[place]))

    model = personal_data.fit_tagger([w for _ in range(500) for w in personal_data.lessons(text("@", ".")[0])])
    samples = [text(" at ", " dot ") for _ in range(100)]
    found = personal_data.find_spans([sample for sample, _ in samples], model)
    assert not any(known for known, _ in found)
    assert sum(spans == [hidden] for (_, spans), (_, hidden) in zip(found, samples, strict=True)) >= 80


@pytest.mark.parametrize("size", [0, 1, 239, 240, 241, 432, 433, 5000])
def test_windows_hold_every_character(size):
    held = {place for start in personal_data.window_starts("x" * size) for place in range(start, start + personal_data.WINDOW)}
    assert held >= set(range(size))


def test_tagger_adds_numbers_that_no_pattern_matches(spark):
    """It learns from the few documents with personal data, however many others there are."""
    rng = random.Random(8)
    filler = "the of and in to was for on that with as by at from".split()
    rows, missed = [], {}
    for i in range(2400):
        words = [rng.choice(filler) for _ in range(40)]
        words[5] = str(rng.randrange(2000))
        if i % 8 == 0:
            a, b, c = rng.randrange(200, 999), rng.randrange(200, 999), rng.randrange(1000, 9999)
            words[20] = f"+1 ({a}) {b}-{c}"
            if i % 64 == 0:
                words[20] = f"1 ({a}) {b}-{c}"
                at = len(" ".join(words[:20])) + 1
                missed[i] = f"phone:{at}:{at + len(words[20])}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert not any(got[i]["base"] for i in missed)
    assert sum(got[i]["spans"] == span for i, span in missed.items()) >= 0.7 * len(missed)
    assert not any(r["spans"] for i, r in got.items() if i % 8)


def test_random_strings_are_found_and_words_are_not(spark, tmp_path):
    rng = random.Random(4)
    letters = secret_scan.ENCODINGS["base64"][:62]
    rows, secrets = [], {}
    for i in range(600):
        words = ["".join(rng.choices("etaoinshr", k=rng.randrange(3, 22))).capitalize() for _ in range(40)]
        if i % 6 == 0:
            words[20] = "".join(rng.choices(letters, k=32))
            at = len(" ".join(words[:20])) + 1
            secrets[i] = f"random:{at}:{at + 32}"
        if i % 6 == 1:
            words[20] = "Chapter-2-of-the-Annual-Report-on-Rivers"
        rows.append((i, " ".join(words)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["spans"] for r in secret_scan.secret_spans(spark, str(tmp_path)).collect()}
    assert sum(got[i] == span for i, span in secrets.items()) >= 0.8 * len(secrets)
    assert sum(bool(got[i]) for i in got if i not in secrets) <= 0.1 * len(secrets)


@pytest.mark.parametrize("length", [16, 32])
def test_random_letters_in_one_case_are_found(spark, tmp_path, length):
    """The keys are made up for the test."""
    rng = random.Random(9)
    filler = "the of and in to was for on that with as by at from internationalisation responsibilities".split()
    rows, secrets = [], {}
    for i in range(1200):
        words = [rng.choice(filler[: 14 + 2 * (i % 20 == 1)]) for _ in range(40)]
        if i % 3 == 0:
            words[20] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
            at = len(" ".join(words[:20])) + 1
            secrets[i] = f"random:{at}:{at + length}"
        rows.append((i, " ".join(words)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["spans"] for r in secret_scan.secret_spans(spark, str(tmp_path)).collect()}
    assert sum(got[i] == span for i, span in secrets.items()) >= (0.3 if length == 16 else 0.6) * len(secrets)
    assert sum(bool(got[i]) for i in got if i not in secrets) <= 0.1 * len(secrets)


def test_paths_are_no_secrets(spark, tmp_path):
    """Two strings without a decoy prove nothing. The texts are made up for the test."""
    rows = [(1, "see org/wiki/History-of-the-River-Thames for it"), (2, "in src/main/java/org/example/FileReader it is")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [r["spans"] for r in secret_scan.secret_spans(spark, str(tmp_path)).collect()] == ["", ""]


def test_limits_by_hand():
    counts = [
        ("hex/20", 0, 15, 0),  # with the 25 of the next length class: 40 strings, one decoy and one assumed
        ("hex/21", 1, 25, 1),
        ("hex/21", 2, 0, 1),  # three of 40 are too many
        ("hex/24", 0, 19, 0),  # one assumed decoy in 19 is too many
        ("base64/20", 3, 20, 0),  # one in 20 is just allowed
    ]
    assert secret_scan.limits_of(counts, 0.05) == {"hex/20": 1, "hex/21": 1, "base64/20": 11}


def test_randomness_by_hand():
    """The three p-values of strings whose statistics are easy to work out."""
    # 16 different hex digits in order: even use, 2 runs where 9 are expected, strong correlation.
    name, p = secret_scan.randomness("0123456789abcdef")
    assert name == "hex"
    mean, spread = 9, math.sqrt(8 * 7 / 15)
    runs = math.erfc((mean - 2) / spread / math.sqrt(2))
    values = np.arange(16) - 7.5
    serial = math.erfc((values[1:] * values[:-1]).sum() / (values**2).sum() * 4 / math.sqrt(2))
    assert p == pytest.approx(min(runs, serial))
    # Low and high digits in turn: even use, 16 runs where 9 are expected.
    values = np.array([0, 15] * 4 + [7, 8] * 4) - 7.5
    serial = math.erfc(abs((values[1:] * values[:-1]).sum()) / (values**2).sum() * 4 / math.sqrt(2))
    assert secret_scan.randomness("0f0f0f0f78787878")[1] == pytest.approx(min(runs, serial, 1), rel=0.05)
    assert secret_scan.randomness("0" * 16)[1] == 0


def test_quality_on_held_out_labels(spark):
    folder = tables_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_knn.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.95 * len(good)
    assert sum(bad) <= 0.3 * len(bad)


def test_scores_are_votes_of_the_nearest_labelled_texts():
    """Against a plain sort of all cosines, over texts made up for the test."""
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab cd, EF 12.\n", k=rng.randrange(400))).encode() for _ in range(120)] + [b""]
    labels = np.array([rng.randrange(2) for _ in texts])
    model = quality_knn.fit(*quality_knn.profiles(texts), labels)
    asked = [t[::-1] for t in texts[:40]] + [b"", b"a"]
    vectors = model.layout(*quality_knn.profiles(asked))
    for score, vector in zip(model.scores(asked), vectors, strict=True):
        near = sorted(((float(v @ vector), int(y)) for v, y in zip(model.vectors, labels, strict=True)), reverse=True)
        near = near[: quality_knn.NEIGHBOURS]
        assert score == pytest.approx(sum(c * y for c, y in near) / sum(c for c, _ in near), abs=1e-4)


def test_fingerprints_and_edits(spark, corpus):
    folder, docs = corpus
    got = merkle.edit_likeness(spark, folder).collect()
    assert len(got) == len(docs)
    ids = [d for d, *_ in docs]
    by_print = defaultdict(set)
    texts = {d: t or "" for d, t, _ in docs}
    order = sorted(d for d in texts if d is not None)
    for r in got:
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if r["doc_id"] is None or ids.count(r["doc_id"]) > 1:
            continue
        text = texts[r["doc_id"]]
        by_print[r["fingerprint"]].add(text)
        following = order[(order.index(r["doc_id"]) + 1) % len(order)]
        if following is not None and ids.count(following) == 1 and (None not in ids or following != order[0]):
            k = len(text) // 4
            edited = text[: len(text) - k] + texts[following][:k]
            assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert (r["fingerprint"] == r["edited_fingerprint"]) == (text == edited)
            if len(text) > 500:
                assert r["near_edited"] > 0.4
    assert all(len(same) == 1 for same in by_print.values())
    assert len(by_print) == len(set().union(*by_print.values()))


def _measures(text):
    words, lines = _words(text), (text or "").split("\n")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
    repeated = sum(bool(_words(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_rules(spark, corpus):
    folder, docs = corpus
    got = quality_rules.rule_verdicts(spark, folder).collect()
    want = []
    for doc_id, text, _ in docs:
        m = _measures(text)
        want.append((doc_id, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]))
    _same([r[:7] for r in got], want)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_texts_with_many_repeated_lines_are_rejected(spark):
    """`twice` of ten short lines stand twice in a row, so that no longer passage repeats."""
    lines = [f"line{i} has four words" for i in range(10)]
    docs = [(twice, "\n".join(x for i, x in enumerate(lines) for _ in range(1 + (i < twice)))) for twice in (0, 5, 6, 10)]
    got = quality_rules.rule_ledger(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    bit = quality_rules.policy_mask(["repeated_lines"])
    assert {r["doc_id"]: r["failed"] for r in got} == {0: 0, 5: 0, 6: bit, 10: bit}


def test_rule_ablation(spark):
    bits = [0, 1, 1, 2, 3, 4, 8 | 1]
    ledger = spark.createDataFrame([(b,) for b in bits], "failed long")
    got = {r["rule"]: (r["failing"], r["only"]) for r in quality_rules.ablation(ledger, "base").collect()}
    assert got == {"too_short": (4, 3), "repeated_passages": (2, 1)}


ODD_TEXTS = ["", " ", "a", " a", "a ", "  a  b ", "   ", "x\ty\n z", "日本語 テキスト", "\x00a", "<s> </s>", "🙂 ok", "a　b"]
ODD_TEXTS += [" " * 30 + "a", "a" + " " * 30 + "b c", "a b" + " " * 30, " " * 30, "\n" + " " * 8 + "\n"]


def test_token_ids_are_those_of_the_library(spark, corpus):
    folder, docs = corpus
    model = sentencepieces.read_model()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model.content)
    rng = random.Random(6)
    texts = [t for _, t, _ in docs[:60] if t] + ODD_TEXTS + _snippets(rng, ["ab", " ", "  ", "\n", "é", "xyz "], 200)
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    for giant in (10**6, -1):  # whole texts, then all in chunks
        got = sentencepieces.encode(table, model, giant_chars=giant, chunk_chars=7).collect()
        assert len(got) == len(texts)
        assert all(r["token_ids"] == pieces.encode(r["text"]) for r in got)
        assert all(r["restored"] for r in got)
    ids = spark.createDataFrame([(pieces.encode(t), t) for t in texts] + [(None, "")], "ids array<int>, text string")
    assert all(a == b for a, b in ids.select(sentencepieces.decode(spark, F.col("ids"), model), "text").collect())


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_counts_over_blocks(spark, tmp_path, block):
    rng = np.random.default_rng(7)
    want = []
    for name, n in (("a", 0), ("b", 1), ("c", 40), ("d", 200)):
        tokens = rng.integers(0, 4, n)
        (tmp_path / f"{name}.tokens").write_bytes(tokens.astype(token_counts.TOKEN).tobytes())
        docs = "".join(map(str, tokens)).split("3")
        want += [(f"{name}.tokens", i, len(d)) for i, d in enumerate(docs) if i < len(docs) - 1 or d]
    got = token_counts.document_token_counts(spark, str(tmp_path), end_id=3, block_tokens=block).collect()
    _same([(r["file"].rpartition("/")[2], r["document"], r["n_tokens"]) for r in got], want)
