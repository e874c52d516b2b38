"""Drop lines that recur across documents, found by log-style templates.

A line walks down a tree of fixed depth: its number of tokens, then its leading
tokens, then the rest of the line.  Runs of digits count as equal everywhere.
The rest of a long line is read in eight stretches.  Lines under one node that share a
stretch are compared, and have the same template if most tokens are equal, place by
place.  A template can thus have variable fields in several places.

Short lines often recur by chance.  They have no variable fields, numbers included, and
only go where many documents hold them between the same two neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored

LEADING, STRETCHES = 2, 8
#: Lines that share a stretch are all compared with each other up to this number.
COMPARED = 32


def row_id(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Names a document's text; documents may share a ``doc_id``."""
    return F.xxhash64(doc_id, text)


def with_templates(docs: DataFrame, least_tokens: int, least_open: int) -> DataFrame:
    """One row for each line of ``docs`` that can recur: ``doc_id``, ``row``, ``place`` and its template.

    ``same`` is equal for lines that differ in numbers alone or, if ``short``, with fewer than
    ``least_tokens`` tokens, for equal lines with equal neighbours.  Lines of ``least_open`` tokens
    or more also have the ``node`` they reach in the tree and ``words``, a 15-bit hash of each
    token; others have nulls there.
    """
    tokens, count = F.col("tokens"), F.size("tokens")
    # One projection after the other, so that each text and line is split only once.
    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", row_id().alias("row"), F.split("text", "\n").alias("line"))
            .select("doc_id", "row", "line", F.transform("line", lambda x: F.xxhash64(x)).alias("hashes"))
            .select("doc_id", "row", F.inline(F.arrays_zip(
                "line", F.sequence(F.lit(0), F.size("line") - 1).alias("place"), F.col("hashes").alias("hash"),
                F.concat(F.array(F.lit(0).cast("long")), "hashes").alias("before"),
                F.slice("hashes", F.lit(2), F.size("hashes")).alias("after"))))
            .withColumn("line", F.ltrim("line"))
            # Blank lines, rules and lone brackets are structure.
            .where(F.col("line").rlike(r"\p{L}")
                   | (F.length("line") - F.length(F.replace("line", F.lit(" "))) >= least_tokens - 1))
            .select("doc_id", "row", "place", F.xxhash64("hash", "before", F.coalesce("after", F.lit(0))).alias("around"),
                    F.regexp_replace("line", "[0-9]+", "0").alias("line"))
            .select("*", F.split("line", " ").alias("tokens"))
            .select("doc_id", "row", "place", (count < least_tokens).alias("short"),
                    F.when(count < least_tokens, F.col("around")).otherwise(F.xxhash64("line")).alias("same"),
                    F.when(count >= least_open, F.xxhash64(count, F.slice(tokens, 1, LEADING))).alias("node"),
                    F.when(count >= least_open, F.transform(
                        tokens, lambda t: F.xxhash64(t).bitwiseAND((1 << 15) - 1).cast("short"))).alias("words")))


def _stretches(words: str = "words") -> Column:
    """Hashes of the stretches of a line's ``words``, each with its place and node."""
    count = F.size(words)
    width = F.ceil((count - LEADING) / STRETCHES).cast("int")
    return F.array_compact(F.array(*(F.when(LEADING + width * k < count, F.xxhash64(
        "node", F.lit(k), F.slice(words, F.lit(LEADING + 1) + width * k, width))) for k in range(STRETCHES))))


def _alike(pairs: DataFrame, lines: DataFrame, least_equal: float) -> DataFrame:
    """``same`` of the ``pairs`` of lines that share a stretch and have most words equal, place by place."""
    words = lines.select("same", "node", "words")
    equal = F.size(F.filter(F.zip_with("words", "other_words", lambda a, b: a == b), lambda same: same))
    return (pairs.distinct().join(words, "same")
            .join(words.select(F.col("same").alias("other"), F.col("words").alias("other_words")), "other")
            .where(equal >= least_equal * F.size("words"))
            .where(F.arrays_overlap(_stretches(), _stretches("other_words"))).select("same").distinct())


def _pairs_by_rare_words(left: DataFrame, lines: DataFrame, least_equal: float) -> DataFrame:
    """Pairs of each line in ``left`` with all lines of earlier documents that can have enough equal words.

    Of a line's words, at most a known number may differ from those of its partner.  So any
    choice of one word more has one that the partner has in the same place, and the
    rarest ones lead to the fewest lines.
    """
    spot = F.xxhash64("node", "place", "word").alias("spot")
    spots = (lines.join(left.select("node").distinct(), "node", "left_semi")
             .select(F.col("doc_id").alias("other_doc"), F.col("same").alias("other"), "node", F.posexplode("words").alias("place", "word"))
             .select("other_doc", "other", spot))
    shared = spots.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1")
    own = (left.select("doc_id", "same", "node", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
           .select("doc_id", "same", "size", spot))
    # Words that only the line itself has are the rarest, and lead nowhere.
    rarest = F.size("spots") - F.ceil(least_equal * F.col("size")).cast("int") + 1
    rare = (own.join(shared, "spot").groupBy("doc_id", "same", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("spots")).where(rarest > 0)
            .select("doc_id", "same", F.explode(F.slice("spots", F.lit(1), rarest)["spot"]).alias("spot")))
    return rare.join(spots, "spot").where("other_doc < doc_id").select("same", "other")


def varied_templates(placed: DataFrame, least_equal: float) -> DataFrame:
    """``same`` of long lines whose first document comes after one with a variation of the line.

    Only lines under a node that several documents reach are read further.  Where more than
    ``COMPARED`` lines share a stretch, each is first compared with the first of them, and with
    the first that shares any two such stretches.  Most lines of a common template end there;
    the others are looked up among all earlier lines by their rarest words.
    """
    nodes = stored(placed.where("node IS NOT NULL").groupBy("node")
                   .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                        F.min("same").alias("low"), F.max("same").alias("high"))
                   .where("first < last AND low < high").select("node"), "shared-nodes")
    lines = stored(placed.select("doc_id", "same", "node", "words").join(nodes.hint("merge"), "node", "left_semi").groupBy("same")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("node").alias("node"), F.first("words").alias("words")),
                   "compared-lines")
    keys = lines.select("doc_id", "same", F.explode(_stretches()).alias("part"))
    groups = keys.groupBy("part").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    keys = stored(keys.join(groups.where("first < last").select("part", "n"), "part"), "shared-stretches")

    few = keys.where(F.col("n") <= COMPARED)
    earlier = few.select("part", F.col("doc_id").alias("other_doc"), F.col("same").alias("other"))
    near = few.join(earlier, "part").where("other_doc < doc_id").select("same", "other")

    many = keys.where(F.col("n") > COMPARED).groupBy("doc_id", "same").agg(F.collect_set("part").alias("parts"))
    twos = many.select("doc_id", "same", F.explode(F.array_distinct(F.flatten(F.transform("parts", lambda a: F.transform(
        "parts", lambda b: F.xxhash64(F.least(a, b), F.greatest(a, b))))))).alias("part"))
    heads = twos.groupBy("part").agg(F.min(F.struct("doc_id", "same")).alias("head"))
    far = twos.join(heads, "part").where("head.doc_id < doc_id").select("same", F.col("head.same").alias("other"))
    found = stored(_alike(near.unionAll(far), lines, least_equal), "varied-lines")

    left = stored(lines.join(many.select("same").join(found, "same", "left_anti"), "same", "left_semi"), "lines-left")
    return found.unionAll(_alike(_pairs_by_rare_words(left, lines, least_equal), lines, least_equal))


def recurring_lines(docs: DataFrame, least_tokens: int = 8, least_open: int = 16, least_equal: float = 0.7,
                    least_documents: int = 5) -> DataFrame:
    """``row`` and ``drop``: sorted places of the text's lines whose template an earlier document has.

    Documents are ordered by ``doc_id``.  Templates of long lines are counted by their
    first and last document alone, so one that fills many documents needs no large group.
    Nodes, templates and dropped places grow with the documents, so their joins merge
    and send none of them through the driver.
    """
    placed = stored(with_templates(docs, least_tokens, least_open), "line-templates")
    long = (placed.where("NOT short").groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last").select("same", "first"))
    short = (placed.where("short").select("same", "doc_id").distinct().groupBy("same")
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
             .where(F.col("n") >= least_documents).select("same", "first"))
    # A varied template goes from its first document too.
    varied = varied_templates(placed, least_equal).select("same", F.lit(None).cast("long").alias("first"))
    shared = stored(long.unionAll(short).unionAll(varied), "shared-lines")
    return (placed.select("doc_id", "row", "place", "same").join(shared.hint("merge"), "same").where("first IS NULL OR doc_id > first")
            .groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("drop")))


def without_recurring_lines(docs: DataFrame, least_tokens: int = 8, least_open: int = 16,
                            least_equal: float = 0.7, least_documents: int = 5) -> DataFrame:
    """The documents with each recurring line kept only in the first document that has it.

    All columns stay; ``text`` changes where lines go, and ``n_dropped`` counts them.
    A line recurs when documents with different ``doc_id`` hold lines of the same
    template: equal but for numbers or, from ``least_open`` tokens on, with a share of
    ``least_equal`` equal tokens.  Shorter lines than ``least_tokens`` recur
    if ``least_documents`` documents or more hold the very same one between the same lines, or
    the same line and an end of the text; those without a letter always stay, as do repeats
    within one document.  Null and empty texts, and rows without an id,
    stay as they are; a document may end up empty but is never removed.
    """
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("text", "n_dropped")]
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    drops = recurring_lines(rows.select("doc_id", "text"), least_tokens, least_open, least_equal, least_documents)
    # The text travels once, beside the other columns.
    others = F.struct(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("text", "n_dropped")))
    found = (rows.select(others.alias("row"), "text", row_id().alias("id"))
             .join(drops.withColumnRenamed("row", "id").hint("merge"), "id", "left"))
    # What lies between two dropped lines, or a dropped line and an end, is kept as one piece.
    lines = F.split("text", "\n")
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "drop"), F.concat("drop", F.array(F.size("lines"))),
                                lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    return found.withColumn("lines", F.when(F.col("drop").isNotNull(), lines)).select(
        *columns, F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).alias("n_dropped"))
