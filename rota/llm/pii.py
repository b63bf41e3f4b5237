"""Personal data in texts: where it stands and how sure each find is.

Patterns propose spans, checksums and ranges confirm them, and words in front
of a span raise its score. All of it is column expressions: a text is cut by
the same pattern that lists its matches, so the lengths of the pieces and of
the matches between them give every position.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm.columns import unused


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    figures = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    values = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97."""
    plain = F.upper(F.regexp_replace(account, " ", ""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    # A letter stands for two digits, A for 10 to Z for 35.
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(c == "", a).when(
        c >= "A", (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + c.cast("int")) % 97)) == 1


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & luhn(digits)


def _byte(part: Column) -> Column:
    value = F.regexp_replace(part, "^0+", "")
    return (F.length(value) < 3) | ((F.length(value) == 3) & (value <= "255"))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, its confirmation and the words that go with it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    context: str
    sure: float = 0.8  # score of a confirmed span without context; kept from 0.5 on


# Possessive repeats match what plain ones would, without backtracking. The
# lookbehind starts an address only where a run of its characters starts (or
# the last match ended), which keeps long runs without an @ linear.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write"),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.forall(F.split(m, r"\."), _byte), "ip|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), "phone|tel|call|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", mod97, "iban|account|bank"),
    # Nine digits in this form are often something else, so they need a context word.
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), "ssn|social security", 0.4),
)
NEAR = 40  # characters in front of a span that are searched for context words
BLOCK = 128  # matches placed in one array; appending copies it, so a single one would take quadratic time


def _spans(pieces: Column, matches: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order: array<struct<kind, start, end, score>>, in code points."""
    kept = "array<struct<start:int,end:int,match:string,before:string>>"

    def end(done: Column) -> Column:
        return F.try_element_at(done, F.lit(-1))["end"]

    def place(blocks: Column, block: Column) -> Column:
        def add(done: Column, pair: Column) -> Column:
            start = F.coalesce(end(done), end(F.try_element_at(blocks, F.lit(-1))), F.lit(0)) + F.length(pair["piece"])
            return F.concat(done, F.array(F.struct(
                start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"),
                F.right(pair["piece"], F.lit(NEAR)).alias("before"))))
        return F.concat(blocks, F.array(F.aggregate(block, F.array().cast(kept), add)))

    pairs = F.arrays_zip(F.slice(pieces, 1, F.size(matches)).alias("piece"), matches.alias("match"))
    # The outer transform names the pairs, so that they are put together once and not for each block.
    blocks = F.transform(F.array(pairs), lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")), lambda b: F.slice(p, b * BLOCK + 1, BLOCK)))[0]
    placed = F.filter(F.flatten(F.aggregate(blocks, F.array().cast(f"array<{kept}>"), place)),
                      lambda s: kind.confirm(s["match"]))
    scored = F.transform(placed, lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (F.lit(kind.sure) + F.when(s["before"].rlike(f"(?i)\\b({kind.context})"), 0.2).otherwise(0.0)).alias("score")))
    return F.filter(scored, lambda s: s["score"] >= 0.5)


def find_spans(df: DataFrame, text: str = "text", out: str = "pii", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``df`` with a column ``out``: the personal data found in ``text``, ordered by kind and start.

    Each find is a struct of kind, start, end (exclusive, in code points) and
    score. Spans of one kind do not overlap; those of two kinds may. Null and
    empty texts have none. Other columns are kept as they are.
    """
    own = f"_{out}_"
    while any(c.lower().startswith(own.lower()) for c in df.columns):
        own = f"_{own}"
    names = [f"{own}{kind.name}" for kind in kinds]
    # One projection per step, so that each pattern runs once over a text, and a second time only where it matches.
    df = df.withColumns({n: F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(k.pattern), 0)
                         for n, k in zip(names, kinds)})
    df = df.withColumns({f"{n}_cut": F.when(F.size(n) > 0, F.split(text, k.pattern, -1)) for n, k in zip(names, kinds)})
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    df = df.withColumn(out, F.concat(*(
        F.when(F.size(n) > 0, _spans(F.col(f"{n}_cut"), F.col(n), k)).otherwise(none) for n, k in zip(names, kinds))))
    return df.drop(*names, *(f"{n}_cut" for n in names))


def redact(df: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``df`` with every find in ``text`` replaced by its kind in square brackets; of overlapping finds, the first."""
    pii, done = unused(df, "_pii"), unused(df, "_cut")
    spans = find_spans(df, text, pii, kinds)
    ordered = F.array_sort(F.transform(pii, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = F.aggregate(ordered, state, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        s["end"].alias("at"), F.concat(a["text"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]),
                                       F.lit("["), s["kind"], F.lit("]")).alias("text"))).otherwise(a))
    spans = spans.withColumn(done, cut)
    return spans.withColumn(text, F.when(F.size(pii) > 0, F.concat(
        f"{done}.text", F.expr(f"substring(`{text}`, {done}.at + 1)"))).otherwise(F.col(text))).drop(pii, done)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _only(*kinds: str) -> Column:
    return F.filter("pii", lambda s: s["kind"].isin(*kinds))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the four basic kinds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    basic = ("email", "ip", "card", "phone")
    found = find_spans(docs).drop("text")
    return found.select(
        "doc_id",
        *(F.size(_only(k)).cast("long").alias(f"n_{k}") for k in basic),
        F.sha2(_listed(_only(*basic)), 256).alias("base_sha256"),
        _listed(F.col("pii")).alias("spans"),
        F.coalesce(F.array_max(F.transform("pii", lambda s: s["score"])), F.lit(0.0)).alias("highest_score"))
