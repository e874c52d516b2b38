"""Find credentials in documents: known shapes, and strings of high local entropy.

Known shapes are assignments to a name such as ``password``, access key ids and
long hexadecimal strings.  Any other long string is judged by the Shannon
entropy of a window that slides over it, one character class at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.matches import located

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Character classes of the entropy scan: candidate strings, window length, least bits per character.
ENTROPY_CLASSES = [
    ("hex", r"[0-9A-Fa-f]{20,}", 20, 2.8),
    ("base64", r"[A-Za-z0-9+/_=-]{20,}", 20, 3.8),
]
#: Strings that are no secrets however they look: plain words (also hyphenated), plain
#: numbers, UUIDs, dotted or dashed dates, and placeholders.
ALLOWED = [
    r"^[A-Za-z]+$",
    r"^[A-Za-z_=/+-]+$",
    r"^[0-9_=/+-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|placeholder|your[_-]|xxxx",
]
_SLOTS = 128


def highest_entropy(string: Column, window: int) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of the ASCII string.

    One count for each character follows the window: each step adds the entering
    and takes away the leaving character, and mends the sum of n log n by their
    two changes alone.
    """
    points = F.transform(F.split(string, ""), F.ascii)

    def nlogn(n: Column) -> Column:
        return F.when(n < 2, F.lit(0.0)).otherwise(n * F.log2(n))

    def changed(counts: Column, slot: Column, by: int) -> Column:
        return F.concat(F.slice(counts, F.lit(1), slot), F.array(F.get(counts, slot) + by),
                        F.slice(counts, slot + 2, F.lit(_SLOTS)))

    def step(state: Column, i: Column) -> Column:
        new, old = F.get(points, i), F.get(points, i - window)
        n = F.get(state["counts"], new)
        total = state["total"] + nlogn(n + 1) - nlogn(n)
        # The leaving character's count as it stands after the entering one is in.
        m = F.get(state["counts"], old) + F.when(new == old, 1).otherwise(0)
        after = total - nlogn(m) + nlogn(m - 1)
        return F.when(i < window, F.struct(
            changed(state["counts"], new, 1).alias("counts"), total.alias("total"), total.alias("least"),
        )).otherwise(F.struct(
            changed(changed(state["counts"], new, 1), old, -1).alias("counts"), after.alias("total"),
            F.least(state["least"], after).alias("least")))

    start = F.struct(F.array_repeat(F.lit(0), _SLOTS).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("least"))
    walked = F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), start, step)
    return F.log2(F.lit(float(window))) - walked["least"] / window


def _kind(spans: Column, name: str, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(name).alias("kind")))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``spans``: the places of secrets in each document.

    ``known`` holds those of a known shape; ``spans`` adds the strings found by
    their entropy (kinds ``entropy_hex`` and ``entropy_base64``) that no known
    span covers.  Both are arrays of (start, rank, end, kind), ordered by start
    and then by kind; positions count code points, ends are exclusive.  A null or
    empty text has none.  Repeated rows stay repeated; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = F.filter(located(text, ASSIGNMENT, text.contains("=") | text.contains(":")),
                        lambda s: F.length(F.regexp_replace(s["match"], ASSIGNED, "")) >= 6)
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text",
        F.array_sort(F.concat(_kind(assigned, "assign", 1), _kind(located(text, ACCESS_KEY, text.contains("AKIA")), "access", 2),
                              _kind(located(text, HEX), "hex", 3))).alias("known"))
    # The allow-list holds all strings without a digit.
    has_digit, found = F.col("text").rlike("[0-9]"), []
    for rank, (name, candidates, window, bits) in enumerate(ENTROPY_CLASSES, 4):
        found.append(_kind(F.filter(located(F.col("text"), candidates, has_digit), _random_looking(window, bits)),
                           f"entropy_{name}", rank))
    return out.select("doc_id", "known", F.array_sort(F.concat("known", *found)).alias("spans"))


def _random_looking(window: int, bits: float):
    """Test of one located string: not allow-listed, outside all known spans, high in entropy."""
    return lambda s: (~_allowed(s["match"])
                      & ~F.exists("known", lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"]))
                      & (highest_entropy(s["match"], window) >= bits))


def _allowed(string: Column) -> Column:
    verdict = F.lit(False)
    for pattern in ALLOWED:
        verdict = verdict | string.rlike(pattern)
    return verdict


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
