"""Find credentials in text with built-in Spark functions only.

Known forms (assignments, access keys, hexadecimal keys) are found by pattern.
Other long tokens are judged by a battery of randomness tests: which encoding
their characters suggest, whether they spread evenly over its alphabet, and
whether runs and neighbouring characters look independent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Chance that two letters of ordinary text are equal.
TEXT_COINCIDENCE = 0.065
#: The same for text in which only the letters A to F occur.
HEX_TEXT_COINCIDENCE = 0.26


def find(text: Column, pattern: str) -> Column:
    """Array of (start, end, match): leftmost non-overlapping matches, in code points, end exclusive.

    Matches are placed in blocks of about the square root of their number, so a
    text with very many of them doesn't copy its whole array for each.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("match")))

    def blocks(x: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(x["pairs"]))).cast("int"), F.lit(1))
        cut = F.transform(F.sequence(F.lit(0), F.size(x["pairs"]), width), lambda at: F.slice(x["pairs"], at + 1, width))
        return F.transform(
            cut, lambda b: F.struct(b.alias("pairs"), F.aggregate(b, F.lit(0), lambda n, p: n + p["gap"] + F.length(p["match"])).alias("length"))
        )

    def place(parts: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            before = F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda n, p: n + p["length"])

            def step(done: Column, piece: Column) -> Column:
                start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], before) + piece["gap"]
                end = start + F.length(piece["match"])
                return F.concat(done, F.array(F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))))

            return F.aggregate(part["pairs"], empty, step)

        return F.flatten(F.transform(parts, one))

    # One-element arrays hand a computed value to a lambda, which then doesn't compute it again.
    placed = F.transform(F.transform(F.array(F.struct(pairs.alias("pairs"))), blocks), place)[0]
    return F.when(F.size(matches) > 0, placed).otherwise(empty)


def upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, within 0.0002."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(1.5976 * z + 0.070566 * z * z * z))


def battery(token: Column) -> Column:
    """Struct (random, p) for one token.

    ``random`` says that its characters pass, at one in a thousand together, the
    chi-squared test of an even spread over the inferred alphabet, the runs test
    and the test of serial correlation.  ``p`` is the chance that ordinary text
    of this length and alphabet repeats as few characters, so short tokens need
    more evidence.
    """
    has = lambda letters: token.rlike(f"[{letters}]")
    upper, lower, digit = has("A-Z"), has("a-z"), has("0-9")
    hexadecimal = token.rlike("^[0-9A-F]+$") & upper & digit
    alphabet = (
        F.when(hexadecimal, DIGITS + UPPER[:6] + "+/_-=")
        .when(token.rlike("^[A-Z2-7]+=*$") & upper & digit, UPPER + "234567+/_-=")
        .when(token.rlike("^[a-z2-7]+=*$") & lower & digit, LOWER + "234567+/_-=")
        .when(upper & lower & digit, UPPER + LOWER + DIGITS + "+/_-=")
        .when(upper & digit, UPPER + DIGITS + "+/_-=")
        .when(lower & digit, LOWER + DIGITS + "+/_-=")
    )
    # Each step hands its values to the next one's lambda, which so computes none of them again.
    coincidence = F.when(hexadecimal, HEX_TEXT_COINCIDENCE).otherwise(TEXT_COINCIDENCE)
    given = F.array(F.struct(alphabet.alias("alphabet"), F.split(token, "").alias("chars"), coincidence.alias("coincidence")))

    def count(x: Column) -> Column:
        counts = F.transform(F.array_distinct(x["chars"]), lambda c: F.size(F.filter(x["chars"], lambda y: y == c)).cast("double"))
        ranks = F.transform(x["chars"], lambda c: F.instr(x["alphabet"], c).cast("double"))
        return F.struct(
            F.size(x["chars"]).cast("double").alias("n"),
            (F.length(x["alphabet"]) - 5).cast("double").alias("size"),
            F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c).alias("squares"),
            x["coincidence"].alias("coincidence"),
            ranks.alias("ranks"),
        )

    def average(x: Column) -> Column:
        return F.struct(x.alias("of"), (F.aggregate(x["ranks"], F.lit(0.0), lambda s, r: s + r) / x["n"]).alias("mean"))

    def centre(x: Column) -> Column:
        return F.struct(x["of"].alias("of"), F.transform(x["of"]["ranks"], lambda r: r - x["mean"]).alias("offsets"))

    def measure(x: Column) -> Column:
        offsets = x["offsets"]
        pairs = F.zip_with(F.slice(offsets, 1, F.size(offsets) - 1), F.slice(offsets, 2, F.size(offsets) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return F.struct(
            x["of"].alias("of"),
            F.aggregate(offsets, F.lit(0.0), lambda s, r: s + r * r).alias("variance"),
            F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"]).alias("serial"),
            F.size(F.filter(offsets, lambda r: r > 0)).cast("double").alias("above"),
            (F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))) + F.lit(1.0)).alias("changes"),
        )

    def conclude(x: Column) -> Column:
        n, squares, above = x["of"]["n"], x["of"]["squares"], x["above"]
        chi, free = squares * x["of"]["size"] / n - n, x["of"]["size"] - 1
        z_spread = (F.pow(F.greatest(chi, F.lit(0.0)) / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        z_serial = F.coalesce(F.try_divide(x["serial"], x["variance"]), F.lit(1.0)) * F.sqrt(n)
        expected = 2 * above * (n - above) / n + 1
        spread = (expected - 1) * (expected - 2) / (n - 1)
        z_runs = F.coalesce(F.try_divide(x["changes"] - expected, F.sqrt(F.greatest(spread, F.lit(0.0)))), F.lit(99.0))
        limit = 0.001 / 3
        passes = (upper_tail(z_spread) > limit) & (2 * upper_tail(F.abs(z_runs)) > limit) & (2 * upper_tail(F.abs(z_serial)) > limit)
        usual = x["of"]["coincidence"] * n * (n - 1) / 2
        p = upper_tail((usual - (squares - n) / 2) / F.sqrt(usual))
        return F.struct(passes.alias("random"), p.alias("p"))

    verdict = reduce(F.transform, (count, average, centre, measure, conclude), given)[0]
    none = F.struct(F.lit(False).alias("random"), F.lit(1.0).alias("p"))
    return F.when(alphabet.isNotNull(), verdict).otherwise(none)


def random_tokens(text: Column, false_discoveries: float = 0.01) -> Column:
    """Array of (start, end) of tokens that look random, after Benjamini-Hochberg control within the text."""
    mixed = lambda t: t["match"].rlike("[0-9]") & t["match"].rlike("[A-Za-z]")
    judged = F.transform(
        F.filter(find(text, TOKEN), mixed),
        lambda t: F.struct(battery(t["match"]).alias("test"), t["start"].alias("start"), t["end"].alias("end")),
    )
    given = F.array(F.struct(judged.alias("all")))

    def limit(x: Column) -> Column:
        ordered = F.array_sort(F.transform(x["all"], lambda t: t["test"]["p"]))
        within = F.filter(ordered, lambda p, i: p <= (i + 1) * F.lit(false_discoveries) / F.size(x["all"]))
        return F.struct(x["all"].alias("all"), F.array_max(within).alias("limit"))

    def control(x: Column) -> Column:
        return F.filter(x["all"], lambda t: t["test"]["random"] & (t["test"]["p"] <= x["limit"]))

    found = F.transform(F.transform(given, limit), control)[0]
    return F.when(F.size(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))) > 0, found)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of (start, rank, end, kind), ordered by start and kind.

    Positions count code points and ends are exclusive; ``rank`` orders the
    kinds assign, access, hex and random.  A random token that overlaps a span of
    another kind is left out.  A null text has no secrets; rows are independent,
    so repeated rows give repeated results, and all columns are kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(found: Column, kind: str) -> Column:
        rank = KINDS.index(kind)
        return F.transform(
            found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    assigned = F.filter(find(whole, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 12)
    known = docs.withColumn(
        into, F.concat(spans(assigned, "assign"), spans(find(whole, ACCESS), "access"), spans(find(whole, HEX), "hex"))
    ).withColumn("_random", spans(random_tokens(whole), "random"))
    apart = F.filter(
        F.coalesce(F.col("_random"), F.slice(F.col(into), 1, 0)),
        lambda r: ~F.exists(F.col(into), lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])),
    )
    return known.withColumn(into, F.array_sort(F.concat(F.col(into), apart))).drop("_random")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``; null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        fresh = (span["start"] >= state["at"]) & (span["end"] > span["start"])
        added = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["parts"], added)).otherwise(state["parts"]).alias("parts")
        )

    finish = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
