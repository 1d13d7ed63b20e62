"""Finds secrets in texts: known forms, and strings that only a generator would write.

Three kinds have a known form: values assigned to names such as ``password``,
access key ids, and long lower-case hexadecimal strings. The fourth, ``random``,
is any unbroken string that looks drawn at random from the alphabet of its
encoding. Three tests tell that apart from what people write:

- chi-squared uniformity: written letters have very unequal frequencies;
- runs: people seldom switch between capitals, small letters, digits and signs;
- serial correlation: counters and alphabets follow an order.

Each gives a standard score against written text of the same length, so a short
string has to stand out more than a long one to get the same score. The sum of
the scores bounds the chance that written text looks as random. Among all
distinct strings of similar length, the bound is then set such that at most a
given share of those reported is expected to be written text
(Benjamini-Hochberg).

Everything is made of column functions. Texts are never shuffled, only the
places of what was found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.staging import with_staged
from waitwise.session import materialize

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 12
# The kinds in the order in which spans at one place are listed.
KINDS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "(?<![0-9a-f])[0-9a-f]{16,}",
    "random": "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}",
}
RANDOM = list(KINDS).index("random")

# Encodings by the first pattern that fits: alphabet; and of written text in it, the chance
# that two characters are equal and the chance of a switch from one class of characters to another.
DIGITS, SMALL, CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef", 0.1, 0.15),
    ("^[A-Z2-7]+$", CAPITALS + "234567", 0.065, 0.1),
    ("^[a-z0-9]+$", DIGITS + SMALL, 0.065, 0.1),
    ("", CAPITALS + SMALL + DIGITS + "+/-_", 0.06, 0.35),
]
CLASSES = "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
# Scores are compared in steps of this size, always rounded towards written text.
STEP = 0.125
FALSE_SHARE = 0.01


def _by_encoding(token: Column, values: list) -> Column:
    """The value of the first encoding whose pattern fits ``token``."""
    chosen = F.lit(values[-1])
    for (pattern, *_), value in reversed(list(zip(ENCODINGS[:-1], values[:-1]))):
        chosen = F.when(token.rlike(pattern), F.lit(value)).otherwise(chosen)
    return chosen


def _with_surprise(tokens: DataFrame) -> DataFrame:
    """Adds ``surprise``: minus the logarithm of a bound on the chance that written text looks as random as ``token``.

    Null for numbers, which have no encoding to test, and where ``token`` is null.
    """
    token = F.col("token")
    tested = F.when(~token.rlike("^[0-9]*$"), token)
    tokens = with_staged(tokens, {
        "tested": F.when(token.rlike(ENCODINGS[0][0]), F.lower(tested)).otherwise(tested),
        "alphabet": _by_encoding(token, [e[1] for e in ENCODINGS]),
        "equal": _by_encoding(token, [e[2] for e in ENCODINGS]),
        "switch": _by_encoding(token, [e[3] for e in ENCODINGS])})
    tested, n, size = F.col("tested"), F.length("tested").cast("double"), F.length("alphabet").cast("double")
    squares = F.aggregate(F.transform(F.split("alphabet", ""), lambda c: F.when(
        c != "", F.length("tested") - F.length(F.replace(tested, c, F.lit("")))).otherwise(0).cast("double")), F.lit(0.0),
        lambda total, count: total + count * count)
    numbers = F.transform(F.regexp_extract_all("tested", F.lit("."), F.lit(0)), lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    tokens = with_staged(tokens, {
        "chi_squared": size / n * squares - n,
        "switches": F.size(F.regexp_extract_all("tested", F.lit(CLASSES), F.lit(0))) - F.lit(1.0),
        "numbers": numbers})
    add = lambda total, x: total + x
    # The mean is a column of its own: within the next lambda it would be computed for every character.
    tokens = with_staged(tokens, {"mean": F.aggregate("numbers", F.lit(0.0), add) / n})
    tokens = with_staged(tokens, {"steps": F.transform("numbers", lambda x: x - F.col("mean"))})
    products = F.zip_with("steps", F.slice("steps", 2, F.greatest(F.size("steps"), F.lit(1))), lambda x, y: x * F.coalesce(y, F.lit(0.0)))
    spread = F.aggregate(F.transform("steps", lambda x: x * x), F.lit(0.0), add)
    order = F.when(spread > 0, F.abs(F.aggregate(products, F.lit(0.0), add)) / spread).otherwise(1.0)

    equal, switch = F.col("equal"), F.col("switch")
    pairs = n * (n - 1) / 2
    # Unequal frequencies of letters add to the spread of written text as it gets longer.
    uniform = (size + size * (n - 1) * equal - n - F.col("chi_squared")) / (2 * size / n * F.sqrt(pairs * equal * (1 + n / 30)))
    runs = (F.col("switches") - (n - 1) * switch) / F.sqrt((n - 1) * switch * (1 - switch))
    # Without randomness any strength of order is as likely; 1/n is as little as this length can show.
    serial = F.log((1 - F.least(order, 1 - 1 / n)) / F.greatest(order, 1 / n)) / 1.7
    score = F.greatest((uniform + runs + serial) / math.sqrt(3), F.lit(0.0))
    surprise = F.when(score > 0, score * score / 2 + math.log(2)).otherwise(0.0)
    return tokens.withColumn("surprise", surprise).drop("tested", "alphabet", "equal", "switch", "chi_squared", "switches", "numbers",
                                                           "mean", "steps")


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length)).cast("int")


def random_bounds(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The least surprise of a random string, per length class: length_class, least.

    A class holds lengths from one power of two to the next, so there are at most
    31 rows. Copies of a string are tested once.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(docs["text"], F.lit(KINDS["random"]), F.lit(0))).alias("token")).distinct()
    steps = (_with_surprise(tokens).where(F.col("surprise").isNotNull())
             # Beyond 700 the chance itself is no longer a number above 0.
             .groupBy(_length_class(F.length("token")).alias("length_class"),
                      F.floor(F.least("surprise", F.lit(700.0)) / STEP).alias("step")).count())
    within = Window.partitionBy("length_class")
    as_random = F.sum("count").over(within.orderBy(F.desc("step")))
    return (steps.select("length_class", "step", as_random.alias("found"), F.sum("count").over(within).alias("all"))
            .where(F.exp(-F.col("step") * STEP) <= false_share * F.col("found") / F.col("all"))
            .groupBy("length_class").agg((F.min("step") * STEP).alias("least")))


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a pattern, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # The text behind the last match has no match to go with.
    pairs = F.filter(F.zip_with(between, found, lambda gap, token: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), token.alias("token"))), lambda x: x["token"].isNotNull())
    return F.when(text.rlike(pattern), pairs)


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The secrets of every text: doc_id and ``spans``, an array of (start, kind, end).

    ``kind`` is a place in ``KINDS``; ``start`` and ``end`` count characters from 0,
    ``end`` not included. Spans come in order; those of different kinds may cover
    each other, such as a random string within an assignment. Null and empty texts
    have none. Every row is scanned for itself, whatever is repeated.
    """
    bounds = materialize(random_bounds(docs, false_share))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"], docs["text"])
    none = F.array().cast("array<struct<kind: int, gap: int, token: string>>")
    found = F.concat(*[F.coalesce(_matches(F.col("text"), i, pattern), none) for i, pattern in enumerate(KINDS.values())])
    matches = rows.select("row", "doc_id", F.posexplode_outer(found).alias("place", "match")).select("row", "doc_id", "place", "match.*")
    length = F.length("token")
    judged = _with_surprise(matches.withColumnsRenamed({"token": "all_of_it"}).withColumn(
        "token", F.when(F.col("kind") == RANDOM, F.col("all_of_it")))).drop("token").withColumnRenamed("all_of_it", "token")
    judged = judged.join(F.broadcast(bounds), _length_class(length) == F.col("length_class"), "left")
    keep = (F.when(F.col("kind") == 0, F.length(F.regexp_extract("token", ASSIGN, 2)) >= ASSIGN_LEAST)
            .when(F.col("kind") == RANDOM, F.coalesce(F.col("surprise") >= F.col("least"), F.lit(False))).otherwise(F.col("kind").isNotNull()))
    sizes = judged.select("row", "doc_id", "kind", "place", "gap", length.alias("length"), keep.alias("keep")).repartition("row")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("place"))
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end")
    return (sizes.withColumn("end", end).groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(F.when(F.col("keep"), span))).alias("spans")).drop("row"))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
