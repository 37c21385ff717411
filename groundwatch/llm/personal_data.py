"""Personal data in texts: fixed patterns, and further spans learned by weak supervision.

Spans that pass a kind's own check (address parts, check digit, number of digits)
are always reported.  Looser matches are judged: three labelers (the format, a
gazetteer of known prefixes and endings, and the words around) vote for or
against a span or abstain.  Expectation-maximisation estimates how reliable each
labeler is from how they agree, and gives every combination of votes a
probability.  A logistic regression on the span's own form, trained with these
probabilities, has the last word.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.llm.matches import pattern_matches
from groundwatch.llm.text import kept

KINDS = ("email", "ip", "card", "phone")

# A run that failed from its start fails from inside too, so matches begin at the
# start of a run or where the last match ended; possessive loops keep long runs cheap.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
LOOSE = {
    "email_written": (r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,5}", r"[(\[]at[)\]]"),
    "phone_national": (r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", "[0-9]{3}[ .-][0-9]{4}"),
}

# Known endings of addresses, first octets in public use, issuer prefixes of cards, and calling codes.
GAZETTEER = {
    "email": r"(?i)[. )](com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|ch|at|eu)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]\.|2[3-9][0-9]\.)[0-9]{1,3}\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|35|36|6011|65)",
    "phone": r"^(\+ ?(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
# Words that announce such data, and words that announce other numbers.
ANNOUNCED = {
    "email": r"(?i)\b(e-?mail|mail|contact|write to|courriel|correo)\b",
    "ip": r"(?i)\b(ip|host|server|client|address|from)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(tel|telephone|phone|call|mobile|cell|fax|telefon|t[ée]l[ée]fono)\b",
}
OTHER_NUMBERS = r"(?i)\b(version|isbn|issn|order|invoice|serial|id|part|no|nr|section|page|sha|build|release)[.:# ]*$"

LABELERS = ("format", "known", "around")
FORM = ("size", "digits", "parts", "groups", "brackets", "glued", "valid", "is_email", "is_ip", "is_card", "is_phone")
TRAINING_SPANS = 50_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the last digit checks the others; for up to 19 digits."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    at = lambda i: F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda sum_, i: sum_ + F.when(i % 2 == 1, doubled(at(i))).otherwise(at(i)))
    return total % 10 == 0


def _checked(kind: Column, match: Column) -> Column:
    """Whether a match of a fixed pattern passes its kind's check."""
    digits = _digits(match)
    octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", match.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(False)
    )


def _of_kind(patterns: dict[str, str], value: Column) -> Column:
    return F.coalesce(*[F.when(F.col("kind") == kind, value.rlike(pattern)) for kind, pattern in patterns.items()])


def estimate_reliability(votes: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data, for each combination of votes (1, 0 or None).

    Expectation-maximisation for labelers that err independently; it starts from
    the share of votes in favour.  ``votes`` counts the spans of each combination.
    """
    chance = {v: (0.5 + sum(x for x in v if x is not None)) / (1 + sum(x is not None for x in v)) for v in votes}
    for _ in range(rounds):
        total = sum(votes.values())
        true = sum(n * chance[v] for v, n in votes.items())
        prior = (true + 1) / (total + 2)
        agree = []
        for i in range(len(LABELERS)):
            cast = [(v[i], n, chance[v]) for v, n in votes.items() if v[i] is not None]
            # A labeler is taken to be right in four of five cases until the data say otherwise.
            yes_if_true = (8 + sum(n * p for x, n, p in cast if x)) / (10 + sum(n * p for _, n, p in cast))
            yes_if_not = (2 + sum(n * (1 - p) for x, n, p in cast if x)) / (10 + sum(n * (1 - p) for _, n, p in cast))
            agree.append((yes_if_true, yes_if_not))
        for v in votes:
            odds = math.log(prior / (1 - prior))
            for x, (t, f) in zip(v, agree):
                if x is not None:
                    odds += math.log(t / f) if x else math.log((1 - t) / (1 - f))
            chance[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return chance


def _described(spans: DataFrame) -> DataFrame:
    """Add the labelers' votes and what the classifier sees of a span."""
    match, digits = F.col("match"), F.length(_digits(F.col("match")))
    around = F.concat_ws(" ", "before", "after")
    return spans.withColumns({
        "format": F.col("fixed").cast("int"),
        "known": _of_kind(GAZETTEER, match).cast("int"),
        "around": F.when(_of_kind(ANNOUNCED, around), 1).when(F.col("before").rlike(OTHER_NUMBERS), 0),
        "size": F.least(F.length(match), F.lit(40)) / 40.0,
        "digits": F.least(digits, F.lit(20)) / 20.0,
        "parts": F.least(F.size(F.split(match, "[^0-9A-Za-z]+")), F.lit(8)) / 8.0,
        "valid": F.col("fixed").cast("double"),
        "groups": match.rlike("^[0-9]{4}([ -]?[0-9]{4}){3}$").cast("double"),
        "brackets": match.rlike(r"[(\[]").cast("double"),
        "glued": (F.col("before").rlike("[0-9A-Za-z]$") | F.col("after").rlike("^[0-9A-Za-z]")).cast("double"),
    } | {f"is_{k}": (F.col("kind") == k).cast("double") for k in KINDS})


def _likely(spans: DataFrame, known: DataFrame) -> DataFrame:
    """The spans that the trained classifier takes for personal data.

    It is trained on at most about ``TRAINING_SPANS`` of the ``known`` ones, drawn by hash.
    """
    counted = known.groupBy(*LABELERS).count().collect()  # 27 combinations at most
    chance = estimate_reliability({tuple(r[v] for v in LABELERS): float(r["count"]) for r in counted})
    if not chance:
        return spans.limit(0)
    probability = F.coalesce(*[F.when(_votes_are(v), F.lit(p)) for v, p in chance.items()])
    share = min(1.0, TRAINING_SPANS / sum(r["count"] for r in counted))
    drawn = F.pmod(F.xxhash64("match", "before"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
    labelled = known.filter(drawn).withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    labelled = labelled.withColumn("weight", F.when(F.col("label") == 1, probability).otherwise(1 - probability))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FORM), outputCol="form"), LogisticRegression(featuresCol="form", weightCol="weight", regParam=0.001, maxIter=30)]).fit(labelled)
    return model.transform(spans).filter(vector_to_array("probability")[1] > 0.5).select(spans.columns)


def _votes_are(votes: tuple) -> Column:
    same = F.lit(True)
    for name, vote in zip(LABELERS, votes):
        same = same & F.col(name).eqNullSafe(F.lit(vote).cast("int"))
    return same


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The spans of personal data in every whole text, one row for each input row.

    Output: ``row`` (a number), the key, and ``found``, an array of spans ordered
    by kind and start: ``kind`` (its place in ``KINDS``), ``start``, ``end`` in
    characters (end excluded) and ``fixed``, true for the spans of the fixed
    patterns.  Learned spans do not overlap others.  A null text has none.
    """
    loose = F.split(F.col("kind"), "_")[0]
    spans = pattern_matches(docs, PATTERNS | LOOSE, key, text)
    spans = spans.withColumn("fixed", F.col("kind").isin(*KINDS) & _checked(F.col("kind"), F.col("match"))).withColumn("kind", loose)
    spans = kept(spans)
    described = _described(spans.filter("kind is not null"))
    learned = _likely(described.filter(~F.col("fixed")), described).select("row", key, "kind", "start", "end", "fixed")
    fixed = spans.filter("fixed or kind is null").select("row", key, "kind", "start", "end", F.coalesce("fixed", F.lit(False)).alias("fixed"))
    order = Window.partitionBy("row").orderBy("start", F.desc("fixed"), F.desc("end"))
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_fixed = F.min(F.when(F.col("fixed"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    clear = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(next_fixed >= F.col("end"), F.lit(True))
    # Rows without a span stay, to give an empty array.
    placed = fixed.unionByName(learned).withColumn("clear", clear).withColumn("place", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1)
    span = F.when(F.col("kind").isNotNull() & (F.col("fixed") | F.col("clear")), F.struct(F.col("place").alias("kind"), "start", "end", "fixed"))
    missing = spans.select("row", key).distinct()
    found = placed.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("found"))
    empty = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,fixed:boolean>>")
    return missing.join(found, "row", "left").select("row", key, F.coalesce("found", empty).alias("found"))


def written_spans(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    Spans are joined to the text they were found in, not only to its key, so null and
    repeated keys do no harm.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    rows = texts.select(F.struct("key", "text_hash").alias("whose"), "text")
    found = find_personal_data(rows, "whose", "text").filter(F.size("found") > 0).dropDuplicates(["whose"])
    by_start = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.select("whose", by_start.alias("spans")).alias("pii")
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    written = docs[text]
    # Overlapping spans leave nothing between them.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    masked = F.aggregate(
        "pii.spans",
        start,
        lambda made, s: F.struct(
            F.concat(made["done"], F.substring(written, made["at"].cast("int") + 1, F.greatest(F.lit(0), s["start"] - made["at"]).cast("int")), F.get(names, s["kind"])).alias("done"),
            F.greatest(made["at"], s["end"]).alias("at"),
        ),
        lambda made: F.concat(made["done"], F.substring(written, made["at"].cast("int") + 1, F.length(written))),
    )
    same = docs[key].eqNullSafe(F.col("pii.whose.key")) & (F.xxhash64(written) == F.col("pii.whose.text_hash"))
    cleaned = F.when(F.col("pii.spans").isNotNull(), masked).otherwise(written).alias(text)
    return docs.join(found, same, "left").select(*[cleaned if c == text else docs[c] for c in docs.columns])
