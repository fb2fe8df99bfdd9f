"""Document quality by weak supervision: rules vote, and a model learns how far to trust each.

Each rule looks at counts of a text and votes good (1), bad (0) or abstains.
Expectation-maximisation over the votes of all documents estimates the share of
good documents and how each rule votes on good and on bad ones, without labels. The posterior
probability that a document is good replaces the demand that it pass all rules.
The model needs only how often each combination of votes occurs, which is a
table of at most ``3 ** len(RULES)`` rows however large the corpus is.

Counts cover whole texts, in DataFrame functions only. A null or empty text has
no words; it fails outright, like all texts under ``MIN_WORDS`` words and texts
that largely repeat themselves. Rows are independent, so repeated rows get
equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import WORD_BREAK, computed, read_documents, stored

MIN_WORDS = 20
#: Percentage of words in repeated windows above which a text fails outright.
MAX_REPEATED = 30
WINDOW_WORDS = 8
MIN_POSTERIOR = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Name of each rule: condition for a vote for good, and for one for bad. Otherwise it abstains.
RULES = {
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "symbols_per_word": ("50 * n_symbols <= n_words", "5 * n_symbols > n_words"),
    "symbols_per_character": ("300 * n_symbols <= word_chars", "25 * n_symbols > word_chars"),
    "repeated_lines": ("n_dup_lines = 0", "n_dup_lines >= 3 and 100 * n_dup_lines > n_words"),
    "repeated_words": ("50 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
}

#: How often a rule gives each vote on good and on bad documents, before any are seen.
#: It counts like PRIOR_DOCUMENTS documents of either kind.
FIRST_GUESS = {"1": (0.7, 0.4), "0": (0.02, 0.4), "-": (0.28, 0.2)}
FIRST_SHARE = 0.8
PRIOR_DOCUMENTS = 100


def repeated_words(windows: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words covered by the windows found at least twice, given each window's hash and place."""
    placed = F.sort_array(windows)  # equal windows become neighbours
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    beside = F.arrays_zip(placed.alias("x"), F.concat(F.slice(placed, 2, F.size(placed)), none).alias("next"),
                          F.concat(none, placed).alias("last"))
    twice = F.filter(beside, lambda z: F.coalesce(z["x"]["h"] == z["next"]["h"], F.lit(False))
                     | F.coalesce(z["x"]["h"] == z["last"]["h"], F.lit(False)))
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda z: z["x"]["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + size - F.greatest(a["end"], i)).alias("n"), (i + size).alias("end")),
        lambda a: a["n"])


def count_text(docs: DataFrame) -> DataFrame:
    """Add the columns COUNTS, computed from ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))
    rows = computed(docs.drop("windows", *COUNTS), "words", F.filter(F.split(text, WORD_BREAK), lambda w: w != ""))
    places = F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1)
    windows = F.transform(places, lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)))
    rows = computed(rows, "windows", F.when(F.size("words") > WINDOW_WORDS, windows))
    any_twice = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rows = computed(rows, "lines", lines)
    return rows.select(
        *[f"`{c}`" for c in docs.columns if c not in (*COUNTS, "words", "windows", "lines")],
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(any_twice, repeated_words(placed)).otherwise(0).cast("long").alias("n_repeat_words"))


def votes(counted: DataFrame) -> DataFrame:
    """Add ``votes``: one character a rule, 1 for good, 0 for bad, - for an abstention."""
    each = [F.when(F.expr(good), "1").when(F.expr(bad), "0").otherwise("-") for good, bad in RULES.values()]
    return counted.withColumn("votes", F.concat(*each))


def fit_accuracies(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior probability of good for each combination of votes, by expectation-maximisation.

    Rules count as independent given the quality. The first guess keeps some
    weight in all rounds, so that rare votes keep sensible likelihoods and good
    does not change places with bad.
    """
    if not patterns:
        return {}
    share, likely = FIRST_SHARE, [FIRST_GUESS] * len(next(iter(patterns)))
    total, posterior = sum(patterns.values()), {}
    for _ in range(rounds):
        for p in patterns:
            good, bad = share, 1 - share
            for vote, chances in zip(p, likely):
                good, bad = good * chances[vote][0], bad * chances[vote][1]
            posterior[p] = good / (good + bad)
        n_good = sum(posterior[p] * n for p, n in patterns.items())
        share = (FIRST_SHARE * PRIOR_DOCUMENTS + n_good) / (PRIOR_DOCUMENTS + total)

        def chances(rule: int, vote: str) -> tuple[float, float]:
            cast = [(posterior[p], n) for p, n in patterns.items() if p[rule] == vote]
            guess = FIRST_GUESS[vote]
            return ((guess[0] * PRIOR_DOCUMENTS + sum(q * n for q, n in cast)) / (PRIOR_DOCUMENTS + n_good),
                    (guess[1] * PRIOR_DOCUMENTS + sum((1 - q) * n for q, n in cast)) / (PRIOR_DOCUMENTS + total - n_good))

        likely = [{v: chances(k, v) for v in FIRST_GUESS} for k in range(len(likely))]
    return posterior


def judge(voted: DataFrame) -> DataFrame:
    """Add ``posterior``: the probability that a document is good, learned from all votes."""
    found = {r.votes: r["count"] for r in voted.groupBy("votes").count().collect()}
    learned = fit_accuracies(found)
    cases = F.lit(None).cast("double")
    for pattern, p in sorted(learned.items()):
        cases = F.when(F.col("votes") == pattern, F.lit(p)).otherwise(cases)
    return voted.withColumn("posterior", cases)


def quality_rules_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    counted = stored(spark, votes(count_text(read_documents(spark, source_dir).select("doc_id", "text")).drop("text")), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judge(counted).select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("posterior") >= MIN_POSTERIOR)).alias("kept"), "posterior", "votes")
