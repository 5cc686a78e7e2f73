"""Search for secrets: known patterns, and tokens that look random.

Known patterns are assignments to names like `password`, access keys and long hexadecimal
numbers. Besides these, every token of `SHORTEST` characters or more is judged in two steps.

1. Does it fit randomness? Three tests in the alphabet of its encoding (hexadecimal, or the
   kinds of characters it holds): chi-squared uniformity, the number of runs above and below
   the middle of the alphabet, and the correlation of neighbours.
2. Could it be ordinary text? Words alternate between vowels and consonants, and names rarely
   switch between lower case, capitals and digits; random tokens do the opposite. Runs of
   both sorts give a p-value under "the token is ordinary".

Short tokens carry little evidence and ordinary ones are many, so tokens are judged among
others of similar length: a Benjamini-Hochberg cut over each length band keeps the expected
share of ordinary tokens among the reported ones below `FALSE_DISCOVERIES`. Everything runs as
Spark SQL expressions; the cuts need one small table of p-value counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.saved import saved

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = "(AKIA[A-Z0-9]{14,})"
HEX = "([0-9a-f]{16,})"
SHORTEST = 16
TOKEN = f"([A-Za-z0-9+/_=-]{{{SHORTEST},}})"
PATTERNS = {"assign": (ASSIGN, 12), "access": (ACCESS, 18), "hex": (HEX, 16)}
KINDS = [*PATTERNS, "random"]

HEX_DIGITS = "0123456789abcdef"
CHARACTERS = {
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[0-9]": "0123456789",
    "[+/]": "+/",
}
FALSE_DISCOVERIES = 0.05
NOT_RANDOM = 0.001
BINS_PER_UNIT = 10
BINS = 40 * BINS_PER_UNIT

# Places between two characters, and how often ordinary text has a switch there.
LETTERS = "(?i)(?<=[a-z])(?=[a-z])"
VOWEL_SWITCH = "(?i)(?<=[aeiouy])(?=[b-df-hj-np-tv-xz])|(?<=[b-df-hj-np-tv-xz])(?=[aeiouy])"
KIND_SWITCH = "(?<=[a-z])(?=[A-Z])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"
CAPITALS = "(?<=[A-Z])(?=[A-Z])"
VOWEL_SWITCHES = 0.6
KIND_SWITCHES = 0.2
HEX_LETTERS = 0.3

SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"


def _spans(text: Column, pattern: str, kind: int, least: int) -> Column:
    """Spans of all matches whose first group has `least` characters or more.

    The pieces between matches and the matches alternate, so their lengths add up to the
    positions; no match is searched for twice.
    """
    rows = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("part"),
    )

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), row["match"].alias("found")
        )
        wanted = F.length(row["part"]) >= least
        return F.struct(
            end.alias("at"), F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    found = F.aggregate(rows, begin, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _tail(z: Column) -> Column:
    """Approximate two-sided p-value of a normal deviate."""
    z = F.abs(z)
    return F.least(F.lit(1.0), F.exp(-0.717 * z - 0.416 * z * z))


def _fit(token: Column) -> Column:
    """Smallest of three p-values under randomness, corrected for three tests."""
    is_hex = token.rlike("^[0-9a-fA-F]+$")
    plain = F.when(is_hex, F.lower(token)).otherwise(F.translate(F.rtrim(token, F.lit("=")), "-_", "+/"))
    held = F.concat(*(F.when(plain.rlike(x), F.lit(chars)).otherwise("") for x, chars in CHARACTERS.items()))
    alphabet = F.when(is_hex, F.lit(HEX_DIGITS)).otherwise(held)

    def tests(x: Column) -> Column:
        n = F.size(x["codes"]).cast("double")
        k = x["size"]
        squares = F.aggregate(
            F.sequence(F.lit(1), k.cast("int")),
            F.lit(0.0),
            lambda total, c: total + F.pow(F.size(F.filter(x["codes"], lambda v: v == c)).cast("double"), 2),
        )
        ratio = F.greatest((k / n * squares - n) / (k - 1), F.lit(1e-6))
        spread = 2 / (9 * (k - 1))
        uniform = F.greatest((F.pow(ratio, 1 / 3) - (1 - spread)) / F.sqrt(spread), F.lit(0.0))
        pairs = F.arrays_zip(
            F.slice(x["codes"], F.lit(1), F.size(x["codes"]) - 1).alias("a"),
            F.slice(x["codes"], F.lit(2), F.size(x["codes"]) - 1).alias("b"),
        )
        middle = k / 2
        high = F.size(F.filter(x["codes"], lambda v: v > middle)).cast("double")
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        even = 2 * high * (n - high) / n
        runs = (changes - even) / F.sqrt(F.greatest(even * (even - 1) / (n - 1), F.lit(0.25)))
        centre = (k + 1) / 2
        product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - centre) * (p["b"] - centre))
        serial = product / ((k * k - 1) / 12) / F.sqrt(n - 1)
        least = F.least(_tail(uniform), _tail(runs), _tail(serial))
        return F.least(3 * least, F.lit(1.0))

    def numbered(x: Column) -> Column:
        codes = F.transform(F.split(x["plain"], ""), lambda c: F.call_function("instr", x["alphabet"], c))
        return F.struct(codes.alias("codes"), F.length(x["alphabet"]).cast("double").alias("size"))

    # Lambdas bind each intermediate value, which would otherwise be worked out for every character.
    parts = F.array(F.struct(plain.alias("plain"), alphabet.alias("alphabet")))
    return F.element_at(F.transform(F.transform(parts, numbered), tests), 1)


def _evidence(token: Column) -> Column:
    """-log10 of the p-value under "the token is ordinary text"; 0 if it does not fit randomness."""

    def places(pattern: str) -> Column:
        return F.regexp_count(token, F.lit(pattern)).cast("double")

    def deviate(found: Column, of: Column, share: float) -> Column:
        return F.when(of > 0, (found - share * of) / F.sqrt(share * (1 - share) * of)).otherwise(0.0)

    kinds = [token.rlike(x) for x in ("[a-z]", "[A-Z]", "[0-9]")]
    mixed = sum((x.cast("int") for x in kinds[1:]), kinds[0].cast("int")) > 1
    switches = places(KIND_SWITCH) + F.when(kinds[0], places(CAPITALS)).otherwise(0.0)
    unlike_words = -deviate(places(VOWEL_SWITCH), places(LETTERS), VOWEL_SWITCHES)
    unlike_names = deviate(switches, F.length(token) - F.lit(1.0), KIND_SWITCHES)
    z = F.when(mixed, (unlike_words + unlike_names) / 2**0.5).otherwise(unlike_words)
    upper = F.when(z > 0, _tail(z) / 2).otherwise(1.0)
    # Ordinary text seldom keeps to the six hexadecimal letters.
    is_hex = token.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    rare = F.when(is_hex, F.regexp_count(token, F.lit("[A-Fa-f]")) * -math.log10(HEX_LETTERS)).otherwise(0.0)
    evidence = rare - F.log10(F.greatest(upper, F.lit(1e-300)))
    return F.when(_fit(token) < NOT_RANDOM, 0.0).otherwise(evidence)


def _band(span: Column) -> Column:
    """Length band: tokens whose lengths lie within a factor of about 1.4."""
    return F.floor(2 * F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def _bin(evidence: Column) -> Column:
    return F.least(F.floor(evidence * BINS_PER_UNIT), F.lit(BINS)).cast("int")


def _cuts(tokens: DataFrame) -> dict[int, int]:
    """For each length band, the lowest evidence bin whose tokens are reported."""
    counts = tokens.select(F.explode("tokens").alias("t")).groupBy("t.band", "t.bin").count().collect()
    cuts = {}
    for band in {r.band for r in counts}:
        total = sum(r["count"] for r in counts if r.band == band)
        above, cut = 0, BINS + 1
        for row in sorted((r for r in counts if r.band == band), key=lambda r: -r.bin):
            above += row["count"]
            if 10 ** (-row.bin / BINS_PER_UNIT) * total <= FALSE_DISCOVERIES * above:
                cut = row.bin
        cuts[band] = cut
    return cuts


def find_secrets(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add a `secrets` column: an array of (start, kind, end, found), sorted, with known patterns first.

    Positions count code points; `kind` is an index into `KINDS`. Random tokens that overlap a
    known pattern are not repeated. Null and empty texts have no spans. All other columns,
    apart from an earlier `secrets`, stay as they are; `keep` names the ones to return instead.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*(_spans(text, p, i, n) for i, (p, n) in enumerate(PATTERNS.values())))
    columns = keep or [x for x in documents.columns if x != "secrets"]
    scanned = documents.select(
        F.struct(*columns).alias("row"), known.alias("known"), _spans(text, TOKEN, 3, SHORTEST).alias("long")
    )
    unknown = F.filter(
        "long", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    )
    judged = F.transform(
        unknown,
        lambda t: F.struct(t.alias("span"), _band(t).alias("band"), _bin(_evidence(t["found"])).alias("bin")),
    )
    tokens = saved(scanned.select("row", "known", judged.alias("tokens")))
    cuts = _cuts(tokens)
    limit = F.create_map(*(F.lit(x) for pair in (cuts or {0: 0}).items() for x in pair))
    random = F.filter("tokens", lambda t: t["bin"] >= F.element_at(limit, t["band"]))
    spans = F.array_sort(F.concat("known", F.transform(random, lambda t: t["span"])))
    return tokens.select("row.*", spans.alias("secrets"))


def redact(scanned: DataFrame) -> DataFrame:
    """Replace every span of `secrets` in `text` by its kind in brackets and drop the column."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]"))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["out"], F.when(inside, F.lit("")).otherwise(F.concat(gap, name))).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.aggregate(
        "secrets", begin, step, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text")))
    )
    clean = F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))
    return scanned.withColumn("text", clean).drop("secrets")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of secrets in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, keep=["doc_id"])
    counts = [
        F.size(F.array_remove(F.transform("secrets", lambda s: F.when(s["kind"] == i, 1).otherwise(0)), 0))
        .cast("bigint")
        .alias(f"n_{name}")
        for i, name in enumerate(PATTERNS)
    ]
    known = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
