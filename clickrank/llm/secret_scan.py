"""Find secrets in texts: known patterns, and strings that look random.

Strings of 16 or more key characters are put to a battery of randomness tests
for the smallest encoding that holds them (hex, base 32, base 36, base 64): is
the alphabet used evenly (chi-squared), are there as many runs above and below
its middle as chance gives, and is there no correlation from one character to the
next. Its randomness is the smallest of the three p-values. Strings of letters in
one case are an encoding of their own, as most of them are words.

How random is random enough depends on the length: a short word can look random by chance. So
each string is matched with a decoy, the piece of ordinary text of the same
length beside it, which takes the same tests. Counts of strings and decoys by
encoding, length and randomness over the whole corpus give, for each encoding
and length, the least randomness at which the expected share of false
discoveries stays within FALSE_SHARE. Lengths up to a factor of 1.4 apart are
counted together, and one more decoy is assumed than was seen, so a handful of
strings that look random by chance is never enough.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents
from clickrank.workspace import cut_lineage

KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
MIN_LENGTH = 16
POOLED = 2  # length classes to either side that count towards a limit; four classes double the length
WORST = 12  # randomness class of p-values of 1e-6 and less; class = -2 log10 p

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Words that ASSIGN needs; a text without any of them is not searched for it.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

#: Key characters, at least MIN_LENGTH of them.
LONG = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "hex": DIGITS + LOWER[:6],
    "HEX": DIGITS + UPPER[:6],
    "base32": UPPER + DIGITS[2:8],
    "base36": DIGITS + LOWER,
    "base64": DIGITS + UPPER + LOWER + "+/-_",
    # By how common they are in texts: words use the first far more than the last.
    "letters": "etaoinsrhdlucmfywgpbvkxqjz",
}
PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches that pass their length rule, in order."""
    found = []
    low = text.lower()
    if any(h in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> tuple[str, float]:
    """The encoding a string fits and the smallest p-value of the battery.

    Letters in one case count as such also after a capital or another sign.
    """
    if token[1:].isalpha() and (token[1:].islower() or token[1:].isupper()):
        name, token = "letters", token.lower()
    else:
        name = next((n for n, places in PLACES.items() if places.keys() >= set(token)), "base64")
    size, n = len(ENCODINGS[name]), len(token)
    values = [PLACES[name].get(c, 0) for c in token]
    quarters = [0, 0, 0, 0]
    for v in values:
        quarters[4 * v // size] += 1
    widths = [sum(4 * v // size == q for v in range(size)) / size for q in range(4)]
    chi = sum((q - n * w) ** 2 / (n * w) for q, w in zip(quarters, widths, strict=True))
    # Wilson and Hilferty: the cube root of chi-squared / 3 is close to normal.
    even = 0.5 * math.erfc(((chi / 3) ** (1 / 3) - (1 - 2 / 27)) / math.sqrt(2 / 27) / math.sqrt(2))
    high = [2 * v >= size for v in values]
    a = sum(high)
    b = n - a
    if not a or not b:
        return name, 0.0
    runs = 1 + sum(x != y for x, y in zip(high, high[1:], strict=False))
    mean = 1 + 2 * a * b / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centre = sum(values) / n
    square = sum((v - centre) ** 2 for v in values)
    serial = sum((x - centre) * (y - centre) for x, y in zip(values, values[1:], strict=False))
    return name, min(even, _two_sided((runs - mean) / spread), _two_sided(serial / max(square, 1e-9) * math.sqrt(n)))


def _graded(token: str) -> tuple[str, int]:
    """Group (encoding and length class) and randomness class, 0 the most random."""
    name, p = randomness(token)
    length = int(4 * math.log2(min(len(token), 1024)))
    return f"{name}/{length}", min(WORST, int(-2 * math.log10(max(p, 1e-9))))


def suspects(text: str) -> list[dict]:
    """All long strings, graded, each with its decoy's grade."""
    found = []
    for m in LONG.finditer(text):
        token = m[0]
        n = len(token)
        beside = "".join(re.findall(r"[A-Za-z0-9]+", text[max(0, m.start() - 2 * n) : m.start()]))[-n:]
        if len(beside) < n:
            beside += "".join(re.findall(r"[A-Za-z0-9]+", text[m.end() : m.end() + 2 * n]))[: n - len(beside)]
        group, grade = _graded(token)
        decoy = _graded(beside)[1] if len(beside) == n else WORST
        found.append({"start": m.start(), "end": m.end(), "group": group, "grade": grade, "decoy": decoy})
    return found


def _digest(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base, known, suspects) of every row of `docs(doc_id, text)`.

    Spans are in characters. `base` is the text form of the `known` spans.
    Null and empty texts have none.
    """
    span = "struct<start: bigint, kind: int, end: bigint>"
    suspect = "struct<start: bigint, end: bigint, group: string, grade: int, decoy: int>"

    @F.arrow_udf(
        "struct<n_assign: bigint, n_access: bigint, n_hex: bigint, base: string,"
        f" known: array<{span}>, suspects: array<{suspect}>>"
    )
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            known = known_secrets(text or "")
            kinds = [kind for _, kind, _ in known]
            rows.append(
                {
                    "n_assign": kinds.count(0),
                    "n_access": kinds.count(1),
                    "n_hex": kinds.count(2),
                    "base": _digest(known),
                    "known": [{"start": s, "kind": k, "end": e} for s, k, e in known],
                    "suspects": suspects(text or ""),
                }
            )
        place = pa.struct({"start": pa.int64(), "kind": pa.int32(), "end": pa.int64()})
        graded = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "group": pa.string(), "grade": pa.int32(), "decoy": pa.int32()}
        )
        counts = {n: pa.int64() for n in ("n_assign", "n_access", "n_hex")}
        return pa.array(
            rows, pa.struct(counts | {"base": pa.string(), "known": pa.list_(place), "suspects": pa.list_(graded)})
        )

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def limits(scanned: DataFrame, false_share: float = FALSE_SHARE) -> dict[str, int]:
    """By group, the last randomness class up to which at most `false_share` of the strings are expected to be false.

    There is a row for each encoding, length class and randomness class at most,
    whatever the corpus holds, so the counts are small enough for the driver.
    """
    graded = scanned.select(F.explode("suspects").alias("s"))
    sides = F.explode(
        F.array(
            F.struct(F.col("s.grade").alias("grade"), F.lit(1).alias("own"), F.lit(0).alias("decoy")),
            F.struct(F.col("s.decoy").alias("grade"), F.lit(0).alias("own"), F.lit(1).alias("decoy")),
        )
    )
    counts = (
        graded.select(F.col("s.group").alias("group"), sides.alias("x"))
        .groupBy("group", "x.grade")
        .agg(F.sum("x.own").alias("own"), F.sum("x.decoy").alias("decoy"))
        .collect()
    )
    return limits_of([tuple(row) for row in counts], false_share)


def limits_of(counts: list[tuple[str, int, int, int]], false_share: float) -> dict[str, int]:
    """The limits from (group, randomness class, strings, decoys)."""
    split = [(*group.split("/"), *rest) for group, *rest in counts]
    found: dict[str, int] = {}
    for group in sorted({group for group, *_ in counts}):
        name, length = group.split("/")
        near = [row for row in split if row[0] == name and abs(int(row[1]) - int(length)) <= POOLED]
        for grade in range(WORST):
            own, decoys = (sum(row[side] for row in near if row[2] <= grade) for side in (3, 4))
            if decoys + 1 <= false_share * own:
                found[group] = grade
    return found


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by pattern, and all spans with the random strings that no pattern covers."""
    scanned = cut_lineage(scan(documents(spark, tables_dir)))
    passed = limits(scanned)
    limit = F.create_map(*[F.lit(x) for pair in passed.items() for x in pair]) if passed else F.lit(None).cast("map<string,int>")
    random = F.filter(
        "suspects",
        lambda s: (s["grade"] <= F.coalesce(F.try_element_at(limit, s["group"]), F.lit(-1)))
        & ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    added = F.transform(
        random, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end"))
    )
    names = F.array(*[F.lit(k) for k in KINDS])
    return scanned.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base", 256).alias("base_sha256"),
        F.array_join(
            F.transform(
                F.array_sort(F.concat("known", added)),
                lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")),
            ),
            ",",
        ).alias("spans"),
    )
