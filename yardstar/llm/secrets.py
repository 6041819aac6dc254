"""Secrets in texts: known forms by pattern, unknown ones by a battery of randomness tests.

Every long run of letters and digits is tested under the encoding it seems to have
(hexadecimal, base 32, base 64, ...): the evenness of its characters (chi-squared), the
changes between digits, lower and upper case (runs), and the correlation of neighbours.
The combined p-value is uniform for random strings, whatever their length, and close to
0 for names, dates and paths. So the p-values of all strings of about one length tell how
many ordinary ones are among those above a threshold, and the threshold of each length
is set to keep their share down.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yardstar.llm.common import written

# The known forms: pattern, the group whose length counts, and the fewest characters.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
KINDS = [*KNOWN, RANDOM]

FEWEST_CHARS = 16
CODED = re.compile(rf"[A-Za-z0-9+/_-]{{{FEWEST_CHARS},}}")
PLAIN = re.compile(rf"[A-Za-z0-9]{{{FEWEST_CHARS},}}")
DIGITS, LOWER, UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
# Alphabets from small to large. Each class of an alphabet has to occur in a string:
# letters or digits alone are words and numbers.
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", "234567" + UPPER, DIGITS + LOWER, DIGITS + UPPER,
             DIGITS + LOWER + UPPER, DIGITS + LOWER + UPPER + "+/", DIGITS + LOWER + UPPER + "-_"]
CLASS_OF = np.array([0 if chr(c) in DIGITS else 1 if chr(c) in LOWER else 2 if chr(c) in UPPER else 3
                     for c in range(128)])

SIMULATED = 4000
LONGEST_SIMULATED = 256
P_BINS = 100
# Strings less likely than this to be random are never reported.
LEAST_P = 0.01
FALSE_SHARE = 0.1
LENGTH_CLASSES = [16, 20, 24, 32, 48, 96]


def encoding_of(text: str) -> int | None:
    """Place of the smallest encoding in ``ENCODINGS`` that ``text`` can be in."""
    used = set(text)
    classes = {int(CLASS_OF[ord(c)]) for c in used} - {3}
    for i, alphabet in enumerate(ENCODINGS):
        if used.issubset(alphabet):
            return i if classes == {int(CLASS_OF[ord(c)]) for c in alphabet} - {3} else None
    return None


def departure(codes: np.ndarray, encoding: int) -> np.ndarray:
    """How far each row of alphabet places departs from random ones: the sum of the
    squared standard scores of the three tests."""
    alphabet = np.frombuffer(ENCODINGS[encoding].encode(), np.uint8)
    (rows, n), k = codes.shape, len(alphabet)
    counts = np.bincount((codes + k * np.arange(rows)[:, None]).ravel(), minlength=rows * k).reshape(rows, k)
    uneven = ((counts**2).sum(axis=1) * k / n - n - (k - 1)) / np.sqrt(2 * (k - 1))
    classes = CLASS_OF[alphabet]
    share = np.bincount(classes) / k
    same, cubed = (share**2).sum(), (share**3).sum()
    spread = (n - 1) * same * (1 - same) + 2 * (n - 2) * (cubed - same**2)
    changes = (np.diff(classes[codes], axis=1) != 0).sum(axis=1)
    steady = ((n - 1) * (1 - same) - changes) / np.sqrt(spread)
    centred = codes - codes.mean(axis=1, keepdims=True)
    power = np.maximum((centred**2).sum(axis=1), 1e-9)
    serial = ((centred[:, 1:] * centred[:, :-1]).sum(axis=1) / power + 1 / n) * np.sqrt(n)
    return np.maximum(uneven, 0) ** 2 + np.maximum(steady, 0) ** 2 + serial**2


@functools.lru_cache(maxsize=1024)
def _random_departures(encoding: int, n: int) -> np.ndarray:
    codes = np.random.default_rng([encoding, n]).integers(0, len(ENCODINGS[encoding]), (SIMULATED, n))
    return np.sort(departure(codes, encoding))


def p_random(text: str, encoding: int) -> float:
    """Chance that a random string of the length and encoding of ``text`` departs from
    randomness as far as it does. Beyond 256 characters the standard scores no longer
    depend on the length."""
    places = np.zeros(128, np.int64)
    places[np.frombuffer(ENCODINGS[encoding].encode(), np.uint8)] = np.arange(len(ENCODINGS[encoding]))
    found = departure(places[np.frombuffer(text.encode(), np.uint8)][None], encoding)[0]
    n = len(text) if len(text) <= 64 else min(len(text) // 16 * 16, LONGEST_SIMULATED)
    known = _random_departures(encoding, n)
    return float(len(known) - np.searchsorted(known, found) + 1) / (len(known) + 1)


def known_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, place of the kind and end of each secret of a known form."""
    for rank, (pattern, group, fewest) in enumerate(KNOWN.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= fewest:
                yield match.start(), rank, match.end()


def coded_strings(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and encoding of the strings to test. One that fits no encoding as a
    whole, such as a path, is tested by its parts."""
    for match in CODED.finditer(text):
        encoding = encoding_of(match[0])
        if encoding is not None:
            yield match.start(), match.end(), encoding
            continue
        for part in PLAIN.finditer(text, match.start(), match.end()):
            encoding = encoding_of(part[0])
            if encoding is not None:
                yield part.start(), part.end(), encoding


def _scan(docs: DataFrame) -> DataFrame:
    """Each row's known secrets and, outside them, the strings tested with their p-value."""
    known_type = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))
    tested_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64()),
                                      ("p", pa.float64())]))

    def scan(batches):
        for batch in batches:
            known, tested = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = sorted(known_spans(text))
                known.append([dict(zip(("start", "rank", "end"), s)) for s in spans])
                tested.append([{"start": a, "end": b, "hash": hash_of(text[a:b]), "p": p_random(text[a:b], e)}
                               for a, b, e in coded_strings(text)
                               if not any(low <= a and b <= high for low, _, high in spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known, known_type), pa.array(tested, tested_type)],
                ["doc_id", "known", "tested"])

    return written(docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, known array<struct<start int, rank int, end int>>, "
              "tested array<struct<start int, end int, hash long, p double>>"), "tested-strings")


def hash_of(text: str) -> int:
    """The same 64-bit number for equal strings in every process."""
    import xxhash
    return xxhash.xxh64_intdigest(text) - 2**63


def _length_class(length: Column) -> Column:
    return sum((length >= n).cast("int") for n in LENGTH_CLASSES)


def least_p(p_counts: np.ndarray, false_share: float) -> float:
    """Smallest p-value to report among strings whose p-values are counted in equal bins
    from 0 to 1. Random strings fill all bins alike, so the upper half tells their number;
    the rest above a threshold are ordinary. 1.1 if no threshold keeps their share down."""
    bins = len(p_counts)
    random_per_bin = p_counts[bins // 2:].sum() / (bins - bins // 2)
    for i in range(int(LEAST_P * bins), bins // 2 + 1):
        above = p_counts[i:].sum()
        if above and above - random_per_bin * (bins - i) <= false_share * above:
            return i / bins
    return 1.1


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Find secrets in every whole text of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of (start, rank, end) in code points, sorted, with
    rank the place of the kind in ``KINDS``; one row per input row. Those of known forms
    are all there, overlaps between kinds included. A ``random`` one lies in none of them.
    At most about ``false_share`` of the distinct random strings of a length are expected
    to be ordinary. Strings under 16 characters, and letters or digits alone, are not
    tested. Null and empty texts have no spans; further columns are ignored."""
    scanned = _scan(docs)
    strings = (scanned.select(F.explode("tested").alias("s"))
               .groupBy(_length_class(F.col("s.end") - F.col("s.start")).alias("length"), "s.hash")
               .agg(F.first("s.p").alias("p")))
    counts = np.zeros((len(LENGTH_CLASSES) + 1, P_BINS))
    per_bin = F.least(F.floor(F.col("p") * P_BINS), F.lit(P_BINS - 1)).alias("bin")
    for row in strings.groupBy("length", per_bin).count().collect():  # at most classes x bins rows
        counts[row["length"], row["bin"]] = row["count"]
    limits = F.array(*(F.lit(least_p(c, false_share)) for c in counts))
    passed = F.filter("tested", lambda s: s["p"] >= limits[_length_class(s["end"] - s["start"])])
    found = F.transform(passed, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(RANDOM)).alias("rank"), s["end"].alias("end")))
    return scanned.select("doc_id", F.array_sort(F.concat("known", found)).alias("spans"))


def secrets_report(spark, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))))
    of_kind = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("spans", lambda s: s["rank"] < len(KNOWN))
    return found.select("doc_id", *(of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KNOWN)),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
