"""Fingerprints from the words that follow common words.

Common words stand all over natural text, but what follows them is particular
to a text. Each run of common words is an anchor: its last word, with the chain
of the next ``CHAIN`` content words, is a signature. Case and punctuation do not
matter for anchors. Lists, headings, and languages whose common words are not
known have few anchors; wherever ``STRETCH`` words have gone by without one, content words
chosen by their hash (one in ``STRETCH``) begin a chain, too, so that a fingerprint covers
the whole text. The sorted distinct signatures of a text are its fingerprint.

Fingerprints are compared by Jaccard similarity of their signatures. As it
cannot exceed the ratio of the two sizes, similar fingerprints are searched among
neighbouring classes of size only, and other pairs are never compared.

A text too short for any signature has its distinct words instead. A null or empty
text has none; it is like other empty texts and unlike all others. Repeated rows have
equal fingerprints, columns other than ``doc_id`` and ``text`` are ignored by the report,
and an empty table gives an empty one. Everything here is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.text import WORD_BREAK, computed, read_documents, stored, with_row_key

CHAIN = 2
STRETCH = 4
LEAST_LIKENESS = 0.8

#: Left out of words, so that "the," and "the" are the same.
PUNCTUATION = ".,;:!?…\"'()[]{}«»“”„‘’¡¿*_"

#: Frequent words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from had has have he her his i in is it not of on or she that the they this to was were "
    "with you "
    "au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour qui que se son sur un une "
    "auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von wie wir zu zum "
    "al como con del el ella ellos esta este las lo los más muy no para pero por se sin su sus también una uno y"
).split()


def with_signatures(rows: DataFrame, text: str = "text", name: str = "signatures") -> DataFrame:
    """Add the sorted distinct signatures (32-bit hashes) of the column ``text``."""
    common = sorted(set(COMMON_WORDS))
    words = lambda t: F.filter(F.split(F.lower(F.coalesce(t, F.lit(""))), WORD_BREAK), lambda w: w != "")
    rows = computed(rows, "spot_words", words(F.translate(text, PUNCTUATION, "")))
    placed = F.transform("spot_words", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    rows = computed(rows, "spot_content", F.filter(placed, lambda c: ~c["w"].isin(common)))
    content = F.col("spot_content")

    def signature(c: Column, k: Column) -> Column:
        after_common = c["i"] > F.coalesce(F.get(content, k - 1)["i"], F.lit(-1)) + 1
        no_anchor = (k >= STRETCH) & (F.get(content, k - STRETCH)["i"] == c["i"] - STRETCH)
        chain = [F.get(content, k + j)["w"] for j in range(1, CHAIN)]
        return F.when(after_common, F.hash(F.get(F.col("spot_words"), c["i"] - 1), c["w"], *chain)) \
            .when(no_anchor & (F.pmod(F.hash(c["w"]), F.lit(STRETCH)) == 0), F.hash(c["w"], *chain))

    spots = F.filter(F.transform(content, signature), lambda s: s.isNotNull())
    rows = computed(rows, "spot_hashes", spots)
    found = F.when(F.size("spot_hashes") > 0, F.col("spot_hashes")).otherwise(
        F.transform(words(F.col(text)), lambda w: F.hash(w)))
    return computed(rows, name, F.sort_array(F.array_distinct(found))).drop("spot_words", "spot_content", "spot_hashes")


def fingerprint(signatures: str) -> Column:
    """Signatures as a string: their hexadecimal values in order."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(a: str, b: str, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; 0 where it cannot reach ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0) \
        .otherwise(common / (F.size(a) + F.size(b) - common))


def similar_fingerprints(rows: DataFrame, least: float = LEAST_LIKENESS) -> tuple[DataFrame, DataFrame]:
    """Classes of equal fingerprints, and all pairs of classes that are at least so alike.

    ``rows`` has a unique ``row_key`` and ``signatures``. Returns (row_key, class_key), where a class is named
    by its lowest key, and (class_a, class_b, likeness) with ``class_a < class_b``. Rows
    without signatures are in no pair.

    Two sets this alike share one of their rarest signatures: of n, the first
    ``n - ceil(least * n) + 1``. Sets are partitioned by size so that only equal or neighbouring
    partitions can reach the ratio, and meet there by a rare signature.
    """
    classes = rows.groupBy("signatures").agg(F.min("row_key").alias("class_key"))
    each = classes.select("class_key", F.size("signatures").alias("n"), F.explode("signatures").alias("s"))
    spread = each.groupBy("s").agg(F.count(F.lit(1)).alias("held_by"))
    # A set's own order by rarity; sets are as long as a text has signatures.
    rarest = each.join(spread, "s").groupBy("class_key", "n").agg(F.sort_array(F.collect_list(F.struct("held_by", "s"))).alias("by_rarity"))
    first = F.slice("by_rarity.s", F.lit(1), F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1)
    size_class = F.floor(F.log("n") / -math.log(least) + 1e-9)
    meeting = rarest.select("class_key", "n", size_class.alias("size_class"), F.explode(first).alias("s"))
    # The smaller set also looks into the next partition of larger ones.
    smaller = meeting.withColumn("size_class", F.explode(F.array("size_class", F.col("size_class") + 1)))
    a, b = smaller.alias("a"), meeting.alias("b")
    order = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.class_key") < F.col("b.class_key")))
    found = a.join(b, ["size_class", "s"]).filter(order & (F.col("a.n") >= F.col("b.n") * least - 1e-9)).select(
        F.least("a.class_key", "b.class_key").alias("class_a"), F.greatest("a.class_key", "b.class_key").alias("class_b")).distinct()
    of = lambda side: classes.select(F.col("class_key").alias(f"class_{side}"), F.col("signatures").alias(f"signatures_{side}"))
    pairs = found.join(of("a"), "class_a").join(of("b"), "class_b").select(
        "class_a", "class_b", likeness("signatures_a", "signatures_b", least).alias("likeness"))
    members = rows.select("row_key", "signatures").join(classes, "signatures").select("row_key", "class_key")
    return members, pairs.filter(F.col("likeness") >= least)


def followers(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """Add ``next_key`` to rows with a unique ``row_key``: the next lower key; the last row gets the highest.

    Rows are sorted over all tasks, and a row's place tells its follower's. Only
    the first row of each task has to be matched by itself.
    """
    placed = stored(spark, keys.orderBy(F.desc("row_key")).withColumn("place", F.monotonically_increasing_id()), "places")
    after = placed.select((F.col("place") - 1).alias("place"), F.col("row_key").alias("next_key"))
    task = F.shiftright("place", 33)
    starts = placed.filter(F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) == 0).select(task.alias("task"), "row_key")
    order = Window.orderBy("task")  # one row a task
    turn = starts.select("task", F.coalesce(F.lead("row_key").over(order), F.first("row_key").over(order)).alias("turn_key"))
    return placed.join(after, "place", "left").withColumn("task", task).join(F.broadcast(turn), "task") \
        .withColumn("next_key", F.coalesce("next_key", "turn_key")).drop("place", "task", "turn_key")


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version has its second half replaced by the beginning of the next
    document in descending order of ``doc_id``; the last is followed by the first.
    """
    keyed = with_row_key(spark, read_documents(spark, source_dir).select("doc_id", "text"))
    # Texts are dealt out once, by their key, and serve both as documents and as followers.
    docs = keyed.select("row_key", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 2).cast("int")
    pairs = followers(spark, keyed.select("row_key", "doc_id", half.alias("half"))) \
        .withColumnsRenamed({"row_key": "before", "next_key": "row_key"})
    beginning = F.substring(F.col("text"), F.lit(1), F.col("half"))
    following = with_signatures(docs.join(pairs, "row_key"), "text", "next_signatures") \
        .select(F.col("before").alias("row_key"), "doc_id", "half", beginning.alias("beginning"), "next_signatures")
    both = docs.join(following, "row_key")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - F.col("half")), F.col("beginning"))
    both = with_signatures(computed(both, "edited", edited), "text", "signatures")
    both = with_signatures(both, "edited", "edited_signatures")
    return both.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("signatures").alias("fingerprint"), fingerprint("edited_signatures").alias("edited_fingerprint"),
        likeness("signatures", "edited_signatures").alias("near_edited"), likeness("signatures", "next_signatures").alias("near_next"))
