"""Document fingerprints by I-Match with randomised lexicons.

Only terms whose document frequency lies within a band count: common words say little, rare ones
change with every edit. As the band is a share of the documents, it holds a bounded number of terms,
whatever the corpus. They are kept as a bit map over hashed terms. A text's distinct terms in the
band are sorted, and hashed once for each of several random subsets of the lexicon. Texts that
differ in some terms still agree on the subsets that miss those terms, so the share of equal hashes
tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.llm.text import evaluated, range_number, whole
from fleetlake.session import checkpoint_root

BAND = (0.001, 0.2)  # least and greatest share of the documents that hold a term
SLOTS = 1 << 20  # of the bit map; two terms may share one
LEXICON_BITS = 4  # of a term's hash, that tell lexicons of one size apart
MOST_HASHES = 64 << LEXICON_BITS  # there are no more lexicons
BLOCK_ROWS, MOST_BLOCKS = 1_000, 1_024  # neighbouring documents that are read together


def terms(text: Column) -> Column:
    """Positive hashes of a text's distinct terms, ascending: runs of letters and digits in lower case."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.sort_array(F.transform(F.array_remove(words, ""), lambda w: F.shiftrightunsigned(F.xxhash64(w), 1)))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """One row, ``bits``: the bit map of terms within the band, as 64-bit words in order."""
    counted = docs.select(F.explode(terms(whole(F.col("text")))).alias("term")).groupBy("term").count()
    total = docs.count()
    slot = F.pmod("term", F.lit(SLOTS))
    words = counted.where(F.col("count").between(band[0] * total, band[1] * total)).select(
        F.floor(slot / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(term, {SLOTS}) % 64 AS int))").alias("bits"))
    blank = docs.sparkSession.range(SLOTS // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = words.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits"))


def fingerprint(text: Column, bits: Column) -> Column:
    """The hashes of a text's terms, one for each random lexicon that has some of them.

    A text without any term in the band is hashed by all its terms.
    """
    def known(term: Column) -> Column:
        slot = F.pmod(term, F.lit(SLOTS))
        return F.getbit(F.get(bits, F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1

    in_band = evaluated(terms(text), lambda every: evaluated(
        F.filter(every, known), lambda some: F.when(F.size(some) > 0, some).otherwise(every)))
    return _lexicon_hashes(F.transform(in_band, lambda t: F.struct(lexicon_of(t).alias("lexicon"), t.alias("term"))))


def lexicon_of(term: Column) -> Column:
    """The random lexicon that a term belongs to: the leading bits of its hash, from the first set one on.

    Half of all terms are dealt to 16 lexicons, half of the rest to 16 smaller ones, and so on, so that
    short and long texts both find lexicons of which they hold one or two terms.
    """
    leading = F.floor(F.log2(term + 1))
    return (leading * 32 + F.floor(term / F.pow(F.lit(2), leading - LEXICON_BITS))).cast("long")


def _lexicon_hashes(placed: Column) -> Column:
    """One pass over the sorted terms, in which those of a lexicon are neighbours."""
    none, number = F.lit(-1).cast("long"), lambda c, name: c.cast("long").alias(name)

    def step(so_far: Column, x: Column) -> Column:
        return F.when(so_far["lexicon"] == x["lexicon"], F.struct(
            number(x["lexicon"], "lexicon"), number(F.xxhash64(so_far["hash"], x["term"]), "hash"),
            so_far["done"].alias("done"))).otherwise(F.struct(
                number(x["lexicon"], "lexicon"), number(F.xxhash64(x["term"]), "hash"),
                F.array_append(so_far["done"], so_far["hash"]).alias("done")))

    start = F.struct(none.alias("lexicon"), none.alias("hash"), F.array().cast("array<bigint>").alias("done"))
    return F.aggregate(placed, start, step, lambda end: F.slice(F.array_append(end["done"], end["hash"]), 2, MOST_HASHES))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among all hashes of two fingerprints; two texts without terms are alike."""
    same = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - same
    return F.when(either > 0, same / either).otherwise(F.lit(1.0))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by dots."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>``: the value in the row after it by descending ``doc_id``, the first row's after the last.

    Ids are cut into ranges by sampled splitters. The first row of each range is also sent to the
    range before, so every row finds its next one within its own range. Equal ids are in the order of
    a hash of the first column; a null id comes last.
    """
    at = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    total = rows.count()
    blocks = min(MOST_BLOCKS, 1 + total // BLOCK_ROWS)
    shares = [k / blocks for k in range(1, blocks)]
    splitters = sorted(set(rows.agg(F.percentile_approx(at, shares, 10_000).alias("s")).first()["s"] or [])
                       ) if shares else []
    placed = rows.select("*", at.alias("_at"), F.xxhash64(columns[0]).alias("_tie"),
                         range_number(at, splitters).alias("_block"))
    # One row per range, 1,024 at most.
    firsts = placed.groupBy("_block").agg(F.max(F.struct("_at", "_tie")).alias("_first"))
    up = Window.orderBy("_block")
    firsts = firsts.select("_first", F.coalesce(F.lead("_block").over(up), F.first("_block").over(up)).alias("_before"))
    firsts = F.broadcast(firsts.select("_before", F.col("_first._at").alias("_at"), F.col("_first._tie").alias("_tie")))
    both = placed.join(firsts, ["_at", "_tie"], "left").select(
        "*", F.explode(F.array(F.struct(F.col("_block").alias("to"), F.lit(False).alias("copy")),
                               F.struct(F.col("_before").alias("to"), F.lit(True).alias("copy")))).alias("_sent"))
    down = Window.partitionBy("_sent.to").orderBy("_sent.copy", F.desc("_at"), F.desc("_tie"))
    found = both.where("_sent.to IS NOT NULL").select(
        *rows.columns, "_sent", *[F.lead(c).over(down).alias(f"next_{c}") for c in columns])
    return found.where("NOT _sent.copy").drop("_sent")


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by the start of another text, as many characters or all it has."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.left(text, F.char_length(text) - half), F.left(following, half))


def fingerprints(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Each document's fingerprint, the next document's, and that of the text edited with the next one.

    Columns: ``doc_id, text, edited, fingerprint, edited_fingerprint, next_fingerprint``, the
    fingerprints as arrays of hashes. A null text is empty. A single document is its own next one.
    """
    checkpoint_root(docs.sparkSession)
    bits = lexicon(docs, band).checkpoint().scalar().alias("_bits")  # one row
    own = docs.select("doc_id", whole(F.col("text")).alias("text"), bits)
    own = own.select("doc_id", "text", fingerprint(F.col("text"), F.col("_bits")).alias("fingerprint"))
    pairs = with_next(own, ["text", "fingerprint"])
    pairs = pairs.select("doc_id", "text", "fingerprint", "next_fingerprint",
                         edited(F.col("text"), F.col("next_text")).alias("edited"), bits)
    return pairs.select("*", fingerprint(F.col("edited"), F.col("_bits")).alias("edited_fingerprint")).drop("_bits")
