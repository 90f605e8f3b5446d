"""Find credentials in texts: known forms, and strings that look randomly drawn.

Known forms are assignments to a secret-like name, access key ids and long
hexadecimal runs.  Beyond them, long tokens are tested for in the alphabet they seem to be written in: chi-squared uniformity of the characters, runs above and below the middle of the alphabet, and serial
correlation of neighbours.  Ordinary tokens fail the tests.  Because short
tokens fail less clearly, the level at which a token counts as ordinary is set
for each band of lengths over the whole corpus, by the Benjamini-Hochberg rule;
the tokens left over are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.arrays import block_length, fold_before, once
from flowlens.llm.storage import written

#: Kinds in their order, with the pattern of a match.
BASE_PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SECRET_LENGTH = 6
KINDS = (*BASE_PATTERNS, "random")
#: The end of an assignment whose value is long enough for a secret.
ASSIGNED = rf"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{{{SECRET_LENGTH},}}$"
#: Stands for each character of an assignment while tokens are looked for.
COVER = "\ufdd0"
#: A run of token characters.
TOKEN = rf"(?<![A-Za-z0-9+/_{COVER}-])[A-Za-z0-9+/_{COVER}-]{{20,}}"
#: Alphabets by pattern, narrowest first.
ALPHABETS = {
    r"^[0-9]+$": "",
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[a-z0-9]+$": "abcdefghijklmnopqrstuvwxyz0123456789",
    r"^[A-Z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    r"^[A-Za-z]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    r"^[A-Za-z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    r"": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
#: Share of random tokens among those set aside as ordinary, at most.
FALSE_DISCOVERIES = 0.05
#: A p-value up to which a token counts as ordinary in any corpus.
SURELY_ORDINARY = 0.01
#: Steps per factor of ten in which p-values are counted.
STEPS = 20


def _pieces(text: Column, pattern: str) -> Column:
    """The text as pairs of what lies before a match and the match; the last pair has no match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """Start and end in code points of every match, leftmost first."""

    def place(matched: Column) -> Column:
        lengths = F.transform(matched, lambda piece: F.length(piece["gap"]) + F.length(piece["match"]))
        before = fold_before(lengths, F.lit(0), lambda total, length: total + length)

        def span(piece: Column, at: Column) -> Column:
            begin = at + F.length(piece["gap"])
            end = begin + F.length(piece["match"])
            return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("match"))

        return F.zip_with(matched, before, span)

    matched = F.filter(_pieces(text, pattern), lambda piece: piece["match"].isNotNull())
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), once(matched, place)).otherwise(none)


def _cover_assignments(text: Column) -> Column:
    """The text with every character of a secret's assignment covered, so that positions stay."""
    pattern = BASE_PATTERNS["assign"]
    plain = lambda part: F.replace(part, F.lit(COVER), F.lit(" "))

    def covered(piece: Column) -> Column:
        match = F.coalesce(piece["match"], F.lit(""))
        hidden = F.when(match.rlike(ASSIGNED), F.repeat(F.lit(COVER), F.length(match))).otherwise(match)
        return F.concat(plain(piece["gap"]), hidden)

    return F.when(text.rlike(pattern), F.array_join(F.transform(_pieces(text, pattern), covered), "")).otherwise(plain(text))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def randomness(token: Column) -> Column:
    """How well a random string in the token's alphabet would explain it: a p-value.

    The smallest of three p-values, times three.  Null for plain numbers,
    which have no alphabet to tell random from ordinary.
    """
    alphabet = F.lit(None)
    for pattern, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    chars = F.filter(F.split(token, ""), lambda c: c != "")
    tested = lambda letters: F.when(F.length(letters) > 0, once(chars, lambda found: _three_tests(token, found, letters)))
    return once(alphabet, tested)


def _three_tests(token: Column, chars: Column, alphabet: Column) -> Column:
    """The smallest p-value of the three tests, times three."""
    size, length = F.length(alphabet).cast("double"), F.length(token).cast("double")
    repeats = F.aggregate(
        F.array_distinct(chars),
        F.lit(0.0),
        lambda total, c: total + F.pow(length - F.length(F.replace(token, c, F.lit(""))), F.lit(2)),
    )
    degrees = size - 1
    chi_squared = repeats * size / length - length
    cube = F.pow(F.greatest(chi_squared, F.lit(0.0)) / degrees, F.lit(1 / 3))
    uniformity = _upper_tail((cube - (1 - 2 / (9 * degrees))) / F.sqrt(2 / (9 * degrees)))

    def runs_and_correlation(places: Column) -> Column:
        above = F.size(F.filter(places, lambda x: x > 0)).cast("double")
        pairs = F.zip_with(
            F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
            lambda a, b: F.struct(((a > 0) != (b > 0)).cast("int").alias("turn"), (a * b).alias("product")),
        )
        none = F.struct(F.lit(0).alias("turn"), F.lit(0.0).alias("product"))
        both = lambda total, pair: F.struct(
            (total["turn"] + pair["turn"]).alias("turn"), (total["product"] + pair["product"]).alias("product")
        )
        power = F.aggregate(places, F.lit(0.0), lambda total, x: total + x * x)
        mean = 2 * above * (length - above) / length
        spread = F.sqrt(mean * F.greatest(mean - 1, F.lit(0.5)) / length)

        def smaller(sums: Column) -> Column:
            run_test = F.when(mean == 0, 0.0).otherwise(2 * _upper_tail(F.abs(sums["turn"] - mean) / spread))
            return F.least(run_test, 2 * _upper_tail(F.abs(sums["product"] / power) * F.sqrt(length)))

        return once(F.aggregate(pairs, none, both), smaller)

    # Places in the alphabet, counted from its middle.
    places = F.transform(chars, lambda c: F.position(c, alphabet) - (size + 1) / 2)
    return F.least(F.lit(1.0), 3 * F.least(uniformity, once(places, runs_and_correlation)))


def ordinary_levels(tests: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """Per ``band`` the largest level t at which at most ``rate`` of the p-values up to t are expected of random tokens.

    Counts p-values in steps, so what reaches this process is one number a
    band, however many tests there are.
    """
    step = F.least(F.lit(100 * STEPS), F.floor(-F.log10(F.greatest("p", F.lit(1e-99))) * STEPS))
    counts = tests.select("band", step.alias("step")).groupBy("band", "step").agg(F.count(F.lit(1)).alias("tests"))
    down = Window.partitionBy("band").orderBy(F.desc("step"))
    level = F.pow(F.lit(10.0), -F.col("step") / STEPS)
    rows = (
        counts.withColumn("upto", F.sum("tests").over(down))
        .withColumn("tests", F.sum("tests").over(Window.partitionBy("band")))
        .where(level * F.col("tests") <= rate * F.col("upto"))
        .groupBy("band")
        .agg(F.max(level))
        .collect()
    )
    return dict(map(tuple, rows))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``start, kind, end``, for every row.

    Positions count code points and the end is exclusive; ``kind`` indexes
    ``KINDS``; spans are ordered by start, then kind.  A null or empty text
    has none.  Tokens that overlap a known form are not reported again.  Other
    columns are ignored.
    """
    return _with_spans(docs, "doc_id", "text")


def _with_spans(docs: DataFrame, kept: str, text_column: str) -> DataFrame:
    """The column ``kept`` of every row, and the ``spans`` found in its text."""
    text = F.coalesce(text_column, F.lit(""))
    base = []
    for kind, (name, pattern) in enumerate(BASE_PATTERNS.items()):
        spans = _spans(text, kind, pattern)
        if name == "assign":
            spans = F.filter(spans, lambda span: span["match"].rlike(ASSIGNED))
        base.append(spans)
    scanned = docs.select(kept, F.concat(*base).alias("base"), _spans(_cover_assignments(text), len(base), TOKEN).alias("tokens"))
    # Key ids and hexadecimal runs lie within one token.
    known = f"{COVER}|{BASE_PATTERNS['access']}|{BASE_PATTERNS['hex']}"
    fresh = F.filter("tokens", lambda token: ~token["match"].rlike(known))
    plain = lambda span: F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))
    tested = F.transform(
        fresh,
        lambda t: F.struct(
            plain(t).alias("span"),
            F.floor(F.log2(t["end"] - t["start"])).cast("int").alias("band"),
            randomness(t["match"]).alias("p"),
        ),
    )
    scanned = written(
        scanned.select(kept, F.transform("base", plain).alias("base"), tested.alias("tokens")),
        "secret-spans",
    )
    tests = scanned.where(F.size("tokens") > 0).select(F.inline("tokens")).where(F.col("p").isNotNull())
    levels = ordinary_levels(tests)

    def looks_random(token: Column) -> Column:
        level = F.lit(SURELY_ORDINARY)
        for band, found in levels.items():
            level = F.when(token["band"] == band, F.lit(max(found, SURELY_ORDINARY))).otherwise(level)
        return F.coalesce(token["p"] > level, F.lit(False))

    random = F.transform(F.filter("tokens", looks_random), lambda token: token["span"])
    return scanned.select(kept, F.array_sort(F.concat("base", random)).alias("spans"))


def _replace(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span replaced by ``mark``; spans that touch become one."""
    # Between a span and all before it lies the text from their furthest end to its start.
    reach = fold_before(F.transform(spans, lambda span: span["end"]), F.lit(0), lambda end, other: F.greatest(end, other))
    between = F.zip_with(spans, reach, lambda span, end: F.struct(end.alias("start"), span["start"].alias("end")))
    apart = F.filter(between, lambda gap: (gap["end"] > gap["start"]) | (gap["start"] == 0))
    last = F.struct(F.array_max(F.transform(spans, lambda span: span["end"])).alias("start"), F.length(text).alias("end"))

    def cut(gaps: Column, step: Column) -> Column:
        """Cut blocks of neighbouring gaps from the text, and the gaps from the blocks."""

        def texts(part: Column) -> Column:
            begin = part[0]["start"]
            block = F.substring(text, begin + 1, F.element_at(part, -1)["end"] - begin)
            inside = lambda whole: F.transform(
                part, lambda gap: F.substring(whole, gap["start"] - begin + 1, gap["end"] - gap["start"])
            )
            return F.array_join(once(block, inside), mark)

        begins = F.sequence(F.lit(1), F.size(gaps), step)
        return F.array_join(F.transform(begins, lambda at: once(F.slice(gaps, at, step), texts)), mark)

    return once(F.concat(apart, F.array(last)), lambda gaps: once(block_length(gaps), lambda step: cut(gaps, step)))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every found span replaced by ``mark``; overlapping spans become one.

    All rows and columns stay; ``n_chars``, if there, follows the text.  Each
    row is cut by the spans of its own text, whatever its ``doc_id``.
    """
    # As one column, the document's own columns can have any names.
    rows = _with_spans(docs.select(F.struct("*").alias("document")), "document", "document.text")
    found = F.size("spans") > 0
    text = F.col("document.text")
    clean = F.when(found, _replace(text, F.col("spans"), mark)).otherwise(text)
    changed = F.col("document").withField("text", clean)
    if "n_chars" in docs.columns:
        length = F.length(clean).cast(docs.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", F.when(found, length).otherwise(F.col("document.n_chars")))
    return rows.select(changed.alias("document")).select("document.*")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of known credential forms, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(BASE_PATTERNS)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(BASE_PATTERNS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
