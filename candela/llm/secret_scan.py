"""Finding secrets in texts with SQL functions alone.

Three patterns find secrets by their form. A battery of randomness tests finds further ones: strings
in an encoding such as hexadecimal or base64 whose characters are uniform (chi-squared), change sides
as often as chance has it (runs), and don't depend on their neighbours (serial correlation). A string
is taken for a secret unless the tests show that it isn't random. So that few secrets are dismissed
among the many strings tested, the Benjamini-Hochberg procedure sets that limit, separately for bands
of length, as short strings give the tests less to go by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, and least length. The last two patterns take whole runs of
#: their characters, so shorter runs can be passed over in the pattern itself.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
]
KINDS = [*(form[0] for form in FORMS), "random"]
#: Strings that are tested for randomness: whole runs of base64, else of its URL-safe form, else parts of them.
ENCODED = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24,}+(?![_-])|[A-Za-z0-9_-]{24,}|[A-Za-z0-9+/]{24,}"
#: Pattern of strings in an encoding, and its characters in order. The first that fits counts; the last
#: fits every string.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("[_-]", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Bands of length end with these numbers of characters.
BANDS = [32, 48, 64, 96, 128, 256]
#: Share of random strings among those dismissed, at most.
FALSE_DISMISSALS = 0.05


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def total(values: Column, each: Callable[[Column], Column] = lambda v: v) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + each(v))


def with_matches(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds an array of (start, end, part) of the matches in `text`, from left to right.

    Splitting at the matches gives the text between them, and the lengths of both give the places.
    """
    part = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = rows.withColumn("parts", part).withColumn(
        "gaps", F.when(F.size("parts") > 0, F.split("text", pattern)))
    spans = F.expr("""aggregate(
        arrays_zip(slice(gaps, 1, size(parts)), parts),
        struct(0 AS at, cast(array() AS array<struct<start: int, end: int, part: string>>) AS found),
        (a, x) -> struct(a.at + length(x['0']) + length(x.parts) AS at,
                         array_append(a.found, struct(a.at + length(x['0']) AS start,
                                                      a.at + length(x['0']) + length(x.parts) AS end,
                                                      x.parts AS part)) AS found)).found""")
    none = F.expr("cast(array() AS array<struct<start: int, end: int, part: string>>)")
    return rows.withColumn(name, F.when(F.size("parts") > 0, spans).otherwise(none)).drop("parts", "gaps")


def upper_tail(z: Column) -> Column:
    """The share of the normal distribution above z, to about three digits."""
    return let(z, lambda z: 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * F.pow(z, 3) + 1.5976 * z))))


def is_random(part: Column) -> Column:
    """The p-value of the randomness tests for a string: small if it isn't random.

    Null for a string without digits whose upper-case letters stand as in words and joined names. The
    least of the three p-values counts, times three for having looked three times.
    """
    letters = F.coalesce(*(F.when(part.rlike(form), F.lit(characters)) for form, characters in ENCODINGS))

    def measure(x: Column) -> Column:
        k = F.length(letters).cast("double")
        high = F.transform(x, lambda v: (v >= k / 2).cast("double"))
        return F.struct(
            x.alias("x"), k.alias("k"), F.size(x).cast("double").alias("n"), (total(x) / F.size(x)).alias("mean"),
            total(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda y: y == v)), 2)).alias("squares"),
            total(high).alias("high"),
            total(F.zip_with(F.slice(high, 1, F.size(x) - 1), F.slice(high, 2, F.size(x) - 1), lambda a, b: F.abs(a - b))).alias("turns"))

    def test(m: Column) -> Column:
        spread = 2 / (9 * (m.k - 1))
        uniform = (F.pow((m.k * m.squares / m.n - m.n) / (m.k - 1), 1 / 3) - 1 + spread) / F.sqrt(spread)
        runs = let(2 * m.high * (m.n - m.high), lambda both: F.abs(m.turns - both / m.n) / F.sqrt(
            F.greatest(F.lit(1e-9), both * (both - m.n) / (m.n * m.n * (m.n - 1)))))
        apart = F.transform(m.x, lambda v: v - m.mean)
        serial = let(apart, lambda d: F.abs(total(F.zip_with(
            F.slice(d, 1, F.size(d) - 1), F.slice(d, 2, F.size(d) - 1), lambda a, b: a * b))) / F.greatest(
            F.lit(1e-9), total(d, lambda v: v * v)) * F.sqrt(m.n))
        return F.least(F.lit(1.0), 3 * F.least(upper_tail(uniform), 2 * upper_tail(runs), 2 * upper_tail(serial)))

    places = F.transform(F.split(part, ""), lambda c: (F.instr(letters, c) - 1).cast("double"))
    mixed = F.least(*(F.regexp_count(part, F.lit(pair)) for pair in ("[a-z](?=[A-Z])", "[A-Z](?=[A-Z])"))) >= 3
    return F.when(part.rlike("[0-9]") | mixed, let(let(places, measure), test))


def with_candidates(rows: DataFrame) -> DataFrame:
    """Adds `candidates`: (start, end, band, p) of each encoded string in `text`."""
    def tested(c: Column) -> Column:
        size = c.end - c.start
        band = sum(((size > n).cast("int") for n in BANDS), F.lit(0))
        return F.struct(c.start.alias("start"), c.end.alias("end"), band.alias("band"), is_random(c.part).alias("p"))

    return with_matches(rows, "candidates", ENCODED).withColumn(
        "candidates", F.filter(F.transform("candidates", tested), lambda c: c.p.isNotNull()))


def dismissal_limits(rows: DataFrame) -> dict[int, float]:
    """For each band of length, the p-value up to which strings are not taken for random.

    Counts the strings of all texts by band and tenth of a power of ten of p. Only the limits, one for
    each band at most, reach the driver.
    """
    step = F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest(F.col("c.p"), F.lit(1e-30)))).cast("int"))
    counts = (with_candidates(rows).select(F.explode("candidates").alias("c"))
              .groupBy("c.band", step.alias("step")).count())
    band = Window.partitionBy("band")
    highest_p = F.pow(F.lit(10.0), -F.col("step") / 10)
    dismissed = (counts.withColumn("tested", F.sum("count").over(band))
                 .withColumn("below", F.sum("count").over(band.orderBy(F.desc("step"))))
                 .where(highest_p <= FALSE_DISMISSALS * F.col("below") / F.col("tested")))
    return dict(dismissed.groupBy("band").agg(F.max(highest_p)).collect())


def with_secrets(docs: DataFrame) -> DataFrame:
    """Each row with a `text` as the struct `row`, and its `secrets`: (start, kind, end) of each one, in this order.

    Places are in characters, ends exclusive; kind is a place in KINDS. Secrets of the last kind,
    `random`, don't overlap those that the patterns find. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    limits = dismissal_limits(docs.select(text.alias("text")))
    rows = with_candidates(docs.select(F.struct(*docs.columns).alias("row"), text.alias("text")))
    for kind, pattern, _, _ in FORMS:
        rows = with_matches(rows, kind, pattern)

    def secret(kind: int) -> Callable[[Column], Column]:
        return lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind"), m.end.alias("end"))

    def long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
        return lambda m: F.length(F.regexp_extract(m.part, pattern, group)) >= least

    by_form = F.concat(*(F.transform(F.filter(kind, long_enough(pattern, group, least)), secret(i))
                         for i, (kind, pattern, group, least) in enumerate(FORMS)))
    rows = rows.select("row", "candidates", by_form.alias("by_form"))

    def taken_for_random(c: Column) -> Column:
        above = F.coalesce(*(F.when(c.band == band, c.p > p) for band, p in limits.items()), F.lit(True))
        return above & ~F.exists("by_form", lambda s: (s.start < c.end) & (s.end > c.start))

    others = F.transform(F.filter("candidates", taken_for_random), secret(len(FORMS)))
    return rows.select("row", F.array_sort(F.concat("by_form", others)).alias("secrets"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_random of every row's whole text.

    spans lists all secrets as kind:start:end, by start and then kind, joined by commas; base_sha256 is
    the digest of that list with only those that the patterns find. Null and empty texts have none.
    Repeated rows get equal answers; an empty table gives an empty one.
    """
    names = F.array(*map(F.lit, KINDS))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    base = F.filter("secrets", lambda s: s.kind < len(FORMS))
    return with_secrets(docs.select("doc_id", "text")).select(
        "row.doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:-1])),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        count(len(FORMS)).alias("n_random"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows with every secret in `text` replaced by `mark`; overlapping ones share a mark."""
    def cut(state: Column, secret: Column) -> Column:
        gap = F.substring("row.text", state.at + 1, F.greatest(F.lit(0), secret.start - state.at))
        new = F.when(secret.start >= state.at, F.concat(state.text, gap, F.lit(mark))).otherwise(state.text)
        return F.struct(F.greatest(state.at, secret.end).alias("at"), new.alias("text"))

    left = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                       lambda s: F.concat(s.text, F.substring("row.text", s.at + 1, F.length("row.text"))))
    text = F.when(F.size("secrets") > 0, left).otherwise(F.col("row.text")).alias("text")
    return with_secrets(docs).select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
