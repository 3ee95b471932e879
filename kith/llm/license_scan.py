"""Find licence notices in texts by MinHash over overlapping windows, then exact containment.

Words are compared without case and punctuation, in shingles of five. A text's windows of
``WINDOW`` consecutive shingles overlap by half. Each window has ``len(BANDS)`` signatures, the least
shingle hash under as many different orders, and meets every template window that shares one. Two
windows with similarity s share a signature with probability 1 - (1 - s)^4: 0.97 at 0.6, and 1 when
a text window lies wholly inside a verbatim notice. A template too short for that is a single window
of its own length, and meets text windows of the same length at every word. A met template counts if
the text around the window contains at least the wanted share of its distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.llm.license_notices import NOTICES

WORDS_PER_SHINGLE = 5
WINDOW = 4
STEP = 2

#: Each mask puts the 64-bit shingle hashes into another order.
BANDS = (0x3C6EF372FE94F82B, 0x510E527FADE682D1, 0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179)

#: Orders for the windows of short templates, by the number of their shingles.
SHORT_BANDS = dict(enumerate((0x6A09E667F3BCC908, 0x3B5BE0CD9B05688C, 0x1F83D9AB51527F0E, 0x7137449123EF65CD), 1))


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license``, ``family`` and ``notice``, a row per wording."""
    rows = [F.struct(*[F.lit(x).alias(c) for x, c in zip(row, ("license", "family", "notice"), strict=True)]) for row in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, however often that refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingles(text: Column) -> Column:
    """Hashes of all five-word windows in order; none for fewer words."""
    words = F.array_remove(F.split(F.lower(text), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), "")
    return _let(
        words,
        lambda w: F.when(
            F.size(w) >= WORDS_PER_SHINGLE,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - WORDS_PER_SHINGLE),
                lambda i: F.xxhash64(*[w[i + k] for k in range(WORDS_PER_SHINGLE)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _signatures(shingles: Column, step: int) -> Column:
    """Band after band, the least masked hash of every window."""

    def of_band(mask: int) -> Column:
        masked = F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(mask)))
        return _let(
            masked,
            lambda m: F.transform(
                F.sequence(F.lit(0), F.size(m) - WINDOW, F.lit(step)),
                lambda i: F.least(*[m[i + k] for k in range(WINDOW)]),
            ),
        )

    found = F.concat(*[of_band(mask) for mask in BANDS])
    return F.when(F.size(shingles) >= WINDOW, found).otherwise(F.array().cast("array<bigint>"))


def _short_signatures(shingles: Column, length: int) -> Column:
    """For every shingle, the least masked hash of the ``length`` shingles from it on."""
    masked = F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(SHORT_BANDS[length])))
    if length == 1:
        return masked
    return _let(masked, lambda m: F.transform(m, lambda x, i: F.least(x, *[F.get(m, i + k) for k in range(1, length)])))


def scan_licenses(
    docs: DataFrame, templates: DataFrame, containment: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per key and licence found: ``containment`` (the best share of the template's shingles
    found together) and ``first_word`` (index of the word where the first match's window begins).

    ``templates`` has ``license``, ``notice`` and perhaps ``family``, and must fit into each executor's memory.
    Of the licences of one family, whose wordings are alike, only the best matches are reported. Templates
    of fewer than five words and null ones match nothing; null and empty texts have no row. Rows
    that share a key are reported together.
    """
    family = F.coalesce("family", "license") if "family" in templates.columns else F.col("license")
    known = templates.where("license is not null and notice is not null").select(
        "license", family.alias("family"), _shingles(F.col("notice")).alias("parts")
    )
    signed = _signatures(F.col("parts"), 1)
    for n in SHORT_BANDS:
        signed = F.when(F.size("parts") == n, F.slice(_short_signatures(F.col("parts"), n), 1, 1)).otherwise(signed)
    index = known.select(
        "license", "family", F.array_distinct("parts").alias("wanted"), F.explode(F.array_distinct(signed)).alias("signature")
    )
    lengths = known.select(F.size("parts").alias("n")).distinct().collect()  # a few numbers
    short = [n for n in SHORT_BANDS if n in {r.n for r in lengths}]
    hashed = docs.select(F.col(key).alias("_key"), _shingles(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("parts"))
    signed = hashed.select("_key", "parts", F.concat(
        *[_short_signatures(F.col("parts"), n) for n in short], _signatures(F.col("parts"), STEP)
    ).alias("all"))
    # The outer form keeps Spark from filtering on the size of ``all``, which would compute it twice.
    met = signed.select("_key", "parts", F.posexplode_outer("all").alias("at", "signature")).join(F.broadcast(index), "signature")
    per_band = F.floor((F.size("parts") - WINDOW) / STEP) + 1
    singles = F.size("parts") * len(short)
    start = F.when(F.col("at") < singles, F.pmod(F.col("at"), F.size("parts"))).otherwise(
        F.pmod(F.col("at") - singles, per_band) * STEP
    ).cast("int")
    reach = F.size("wanted")
    around = met.withColumn("start", start).withColumn(
        "near", F.slice("parts", F.greatest(F.col("start") - reach, F.lit(0)) + 1, 2 * reach + WINDOW)
    )
    share = F.size(F.array_intersect("wanted", "near")) / reach
    found = (
        around.select(F.col("_key").alias(key), "license", "family", share.alias("containment"), F.col("start").alias("first_word"))
        .where(F.col("containment") >= containment)
        .groupBy(key, "family", "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )
    best = F.max("containment").over(Window.partitionBy(key, "family"))
    found = found.withColumn("best", best).where("containment = best")
    # A licence may have wordings in several families.
    return found.groupBy(key, "license").agg(
        F.max("containment").alias("containment"), F.min("first_word").alias("first_word")
    )
