"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks give the sure spans. A character tagger (bidirectional
LSTM with CRF transitions) adds spans that the patterns miss, such as a phone
number without + or a card number with dots. It learns from a bounded sample of
windows of the corpus: ordinary text, sure spans, and sure spans rewritten in
ways that no pattern matches. It reads all of every text, in overlapping windows;
each character takes its tag from the window it lies deepest in, and spans are
formed over the whole text, so a span may cross windows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.char_tagger import CharTagger, train
from clickrank.llm.texts import documents
from clickrank.operators.ranking import top_k_per_group

KINDS = ("email", "ip", "card", "phone")
SAMPLE_WINDOWS = 2000  # windows the tagger learns from, half of them with personal data
TEXT_WINDOWS = 4  # of each kind that one text may add to them
LESSON = 96  # characters of such a window
WINDOW = 240  # characters the tagger reads at once
STEP = 192  # so every character is at least 24 away from a cut
BATCH = 512  # windows, up to twice as many

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
#: Any number written in groups, as the tagger may read it.
NUMBER = re.compile(r"[0-9(](?:[\x20()./_-]{0,3}[0-9])+")

#: An address written out, as in: jane (at) mail dot example.
SPELLED = re.compile(
    r"[A-Z0-9._%+-]+[\x20(\[]+at[\x20)\]]+[A-Z0-9-]+(?:[\x20(\[]+dot[\x20)\]]+[A-Z0-9-]+)+", re.IGNORECASE | re.ASCII
)
SPELLINGS = ((" @ ", "."), (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"))

PROSE, NUMBERS_ONLY, KNOWN, REWRITTEN = range(4)  # what a window to learn from shows

#: Characters the tagger tells apart besides letters, capitals, digits, other signs and non-ASCII.
#: Letters are those of "at" and "dot", in either case.
MARKS = " \n@.-+()_,:[]adot"
CODES = len(MARKS) + 5


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(t - 9 if t > 9 else t for t in twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: int, span: str) -> bool:
    """The check each kind must pass, whether a pattern or the tagger found the span."""
    digits = _digits(span)
    if kind == 0:
        return "@" in span[1:-1] or bool(SPELLED.fullmatch(span))
    if kind == 1:
        parts = [p.lstrip("0") for p in span.split(".")]
        return len(parts) == 4 and digits == span.replace(".", "") and all(
            len(p) <= 3 and int(p or 0) <= 255 for p in parts
        )
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def _emails(text: str) -> list[tuple[int, int]]:
    """Address spans, found from each @ outwards, so long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            free = m.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches that pass their checks, in order."""
    if not SIGN.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    for kind, pattern in enumerate((IP, CARD, PHONE), 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found)


def _code_table() -> np.ndarray:
    table = np.full(129, len(MARKS), np.uint8)
    for offset, members in enumerate((range(97, 123), range(65, 91), range(48, 58), [128]), 1):
        table[list(members)] = len(MARKS) + offset
    for code, mark in enumerate(MARKS):
        table[[ord(mark), ord(mark.upper())]] = code
    return table


CODE_OF = _code_table()


def encode(text: str) -> np.ndarray:
    """A code per character."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return CODE_OF[np.minimum(points, 128)]


def window_starts(text: str) -> range:
    """Starts of the windows that together hold all of the text."""
    return range(0, max(len(text) - WINDOW + STEP, 1), STEP) if text else range(0)


def _windows(codes: np.ndarray, starts: Sequence[int], size: int = WINDOW) -> np.ndarray:
    """(size, windows); what lies past the end of the text reads as a line end."""
    padded = np.concatenate([codes, np.full(size, MARKS.index("\n"), np.uint8)])
    return padded[np.asarray(starts)[None, :] + np.arange(size)[:, None]]


def tagged_spans(text: str, starts: Sequence[int], tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans from the tags (WINDOW, windows) of a text's windows.

    Where two windows overlap, each decides the half that lies deeper in it.
    """
    whole = np.zeros(len(text) + WINDOW, np.int8)
    depth = np.zeros(len(whole), np.int8)
    own = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.int8)
    for start, column in zip(starts, tags.T, strict=True):
        place = slice(start, start + WINDOW)
        deeper = own > depth[place]
        whole[place][deeper] = column[deeper]
        depth[place][deeper] = own[deeper]
    cuts = np.flatnonzero(np.diff(whole[: len(text)], prepend=0, append=0)).tolist()
    found = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        if kind := int(whole[start]):
            inner = text[start:end]
            start += len(inner) - len(inner.lstrip())
            end -= len(inner) - len(inner.rstrip())
            if valid(kind - 1, text[start:end]):
                found.append((start, kind - 1, end))
    return found


def find_spans(texts: list[str], model: CharTagger | None) -> list[tuple[list, list]]:
    """For each text its known spans, and those with the tagger's additions that touch none of them."""
    known = [known_spans(t) for t in texts]
    starts = [window_starts(t) if model else range(0) for t in texts]
    added: list[list] = [[] for _ in texts]
    busy = [i for i, s in enumerate(starts) if s]
    while busy:
        group, size = [], 0
        while busy and size < BATCH:
            group.append(busy.pop())
            size += len(starts[group[-1]])
        windows = np.concatenate([_windows(encode(texts[i]), starts[i]) for i in group], axis=1)
        parts = np.array_split(windows, -(-windows.shape[1] // (2 * BATCH)), axis=1)
        tags = np.concatenate([model.decode(part) for part in parts], axis=1)
        for i in group:
            own, tags = tags[:, : len(starts[i])], tags[:, len(starts[i]) :]
            added[i] = [
                (s, k, e)
                for s, k, e in tagged_spans(texts[i], starts[i], own)
                if not any(a < e and s < b for a, _, b in known[i])
            ]
    return [(k, sorted(k + a)) for k, a in zip(known, added, strict=True)]


def rewritten(kind: int, span: str, rng: np.random.Generator) -> str:
    """The same personal data in a form that people write and the patterns miss.

    Addresses of machines have one form only and stay as they are.
    """
    if kind == 0:
        at, dot = SPELLINGS[rng.integers(len(SPELLINGS))]
        name, host = span.split("@")
        return name + at + host.replace(".", dot)
    if kind == 1:
        return span
    mark = str(rng.choice([".", "/", "_", "  "] if kind == 2 else [" ", ".", "-", "/", ""]))
    if kind == 2:
        return mark.join(re.findall("[0-9]{1,4}", _digits(span)))
    groups = re.findall("[0-9]+", span)
    return span[1:] if rng.random() < 0.3 else mark.join(groups)


def with_rewritten_spans(text: str, rng: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its known spans rewritten, and where they are now."""
    parts, spans, done, size = [], [], 0, 0
    for start, kind, end in known_spans(text):
        if start < done:
            continue
        new = rewritten(kind, text[start:end], rng)
        size += start - done
        spans.append((size, kind, size + len(new)))
        parts += [text[done:start], new]
        size, done = size + len(new), end
    return "".join([*parts, text[done:]]), spans


def _shape(number: str) -> str:
    return re.sub("[0-9]", "0", number)


def lessons(text: str) -> list[dict]:
    """Some windows of a text to learn from: prose, other numbers, known spans, and rewritten spans.

    `numbers` are the shapes of numbers in the window that nothing is known of,
    `shapes` those of its rewritten spans.
    """
    if not SIGN.search(text):
        return []
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    versions = [(KNOWN, text, known_spans(text))]
    if versions[0][2]:
        versions.append((REWRITTEN, *with_rewritten_spans(text, rng)))
    found, step = [], LESSON // 2
    for group, version, spans in versions:
        held = {n for s, _, e in spans for n in range(max(0, (s - LESSON) // step + 1), (e - 1) // step + 1)}
        signs = {n for m in SIGN.finditer(version) for n in (m.start() // step - 1, m.start() // step)} - held
        prose = set(range(len(version) // step + 1)) - held - signs
        wanted = {PROSE: prose, NUMBERS_ONLY: signs - {-1}, KNOWN: held} if group == KNOWN else {REWRITTEN: held}
        for kind, places in wanted.items():
            for place in rng.permutation(sorted(places))[:TEXT_WINDOWS].tolist():
                found.append({"group": kind} | _lesson(version, int(place) * step, spans))
    return found


def _lesson(text: str, start: int, spans: list[tuple[int, int, int]]) -> dict:
    end = start + LESSON
    tags = np.zeros(LESSON, np.uint8)
    inside = [(s, k, e) for s, k, e in spans if s < end and start < e]
    for s, kind, e in inside:
        tags[max(0, s - start) : e - start] = kind + 1
    numbers = [m for m in NUMBER.finditer(text, max(0, start - LESSON), end + LESSON) if m.start() < end and start < m.end()]
    return {
        "codes": _windows(encode(text[start:end]), [0], LESSON)[:, 0].tobytes(),
        "tags": tags.tobytes(),
        "numbers": [_shape(m[0]) for m in numbers if not any(s < m.end() and m.start() < e for s, _, e in inside)],
        "shapes": [_shape(text[s:e]) for s, k, e in inside if k > 1],
    }


def fit_tagger(windows: list[dict], max_windows: int = SAMPLE_WINDOWS) -> CharTagger | None:
    """Train on `lessons`; None if they have no known spans.

    A quarter of the windows each is prose, has other numbers, has known spans, and
    has rewritten ones. A number that no pattern matches but that is written like a
    rewritten one may be personal data, so windows that hold one are left out.
    """
    if not any(w["group"] == KNOWN for w in windows):
        return None
    shapes = {shape for w in windows if w["group"] == REWRITTEN for shape in w["shapes"]}
    sure = [w for w in windows if not shapes & set(w["numbers"])]
    chosen = []
    for group in (PROSE, NUMBERS_ONLY, KNOWN, REWRITTEN):
        chosen += [w for w in sure if w["group"] == group][: max_windows // 4]
    codes, tags = (np.stack([np.frombuffer(w[side], np.uint8) for w in chosen], axis=1) for side in ("codes", "tags"))
    return train(codes.astype(np.int64), tags.astype(np.int64), CODES, len(KINDS) + 1)


def training_windows(docs: DataFrame, max_windows: int = SAMPLE_WINDOWS) -> list[dict]:
    """`lessons` from all documents, at most `max_windows` of each group, chosen by hash."""
    texts = pa.list_(pa.string())
    kind = {"group": pa.int32(), "codes": pa.binary(), "tags": pa.binary(), "numbers": texts, "shapes": texts}

    @F.arrow_udf("array<struct<group: int, codes: binary, tags: binary, numbers: array<string>, shapes: array<string>>>")
    def taught(texts: pa.Array) -> pa.Array:
        return pa.array([lessons(t) for t in texts.to_pylist()], pa.list_(pa.struct(kind)))

    signs = docs.where(F.col("text").rlike("[0-9@]"))
    windows = signs.select(F.explode(taught("text")).alias("window")).select("window.*")
    place = F.xxhash64("codes", "tags")
    kept = top_k_per_group(windows, ["group"], [place, F.col("codes"), F.col("tags")], max_windows, ["codes"])
    return kept.orderBy("group", "rank").toArrow().to_pylist()


def _digest(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, max_windows: int = SAMPLE_WINDOWS) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans) of every row of `docs(doc_id, text)`.

    Counts and `base` are of the pattern matches; `spans` has the tagger's too.
    Spans are in characters, in the form kind:start:end. Null and empty texts have none.
    """
    model = fit_tagger(training_windows(docs, max_windows), max_windows)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = [f"n_{k}" for k in KINDS]

    @F.arrow_udf(f"struct<{', '.join(f'{c} bigint' for c in counts)}, base string, spans string>")
    def search(texts: pa.Array) -> pa.Array:
        found = find_spans([t or "" for t in texts.to_pylist()], shared.value)
        kinds = np.array([np.bincount([k for _, k, _ in known], minlength=4) if known else [0] * 4 for known, _ in found])
        columns = [pa.array(kinds.reshape(-1, 4)[:, i].astype(np.int64)) for i in range(4)]
        columns += [pa.array([_digest(f[i]) for f in found], pa.string()) for i in range(2)]
        return pa.StructArray.from_arrays(columns, [*counts, "base", "spans"])

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the sure spans, and all spans."""
    return find_personal_data(documents(spark, tables_dir)).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans"
    )
