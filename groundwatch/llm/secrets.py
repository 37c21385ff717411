"""Secrets in texts: random-looking strings, with a random forest to remove false findings.

Candidates are long runs of letters and digits, words that mix letters with digits or
symbols as passwords do, and passwords in connection strings.  The forest sees a
candidate's length, how its characters follow each other, how much of it familiar
words cover, how it opens, its path and the words beside it.  All of this, familiar words
included, it learns from findings that people have labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwatch.llm.matches import pattern_matches
from groundwatch.llm.text import kept

# Matches start at the start of a run; the loops give nothing back, so long runs stay cheap.
# Equals signs only pad the end: a run with a value right after them is the name of that value.
RUN = "[A-Za-z0-9+/_-]"
LONG_RUN = rf"(?<!{RUN})(?=[A-Za-z+/_-]{{0,64}}+[0-9])(?={RUN}{{14}}(?:{RUN}{{2}}|{RUN}=|==)){RUN}++(?:=++(?![\"'`]?{RUN})|(?!=))"
# The password of scheme://user:password@host.
CONNECTION = r"(?<=://[^\s:@/]{1,40}:)[^\s:@/\"'`]++(?=@)"
# Letters with digits or symbols among them, between white space, quotes or an assignment.
# Symbols that only end a word are punctuation, and hyphens join words such as covid-19.
MIXED = r"(?<![^\s\"'`=:(])(?=[A-Za-z0-9_]*+[!#$%^&*+~@]++[A-Za-z0-9]|[A-Za-z_]*+[0-9])(?=[^A-Za-z\s]*+[A-Za-z])(?:[A-Za-z0-9!#$%^&*+~_]|[.@](?=[A-Za-z0-9!#$%^&*])(?![A-Za-z0-9-]++[.:/])){8,}+(?![^\s\"'`,;).])"
CANDIDATE = {"secret": (f"{CONNECTION}|{LONG_RUN}|{MIXED}", "[0-9!#$%^&*+~@]")}

# Names under which credentials are stored, and names of digests and numbers that look like them.
CREDENTIAL_NAMES = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential)"
OTHER_NAMES = r"(?i)\b(sha-?[0-9]*|md5|commit|revision|checksum|hash|digest|etag|uuid|isbn|order|invoice|version|integrity)\b"

FEATURES = ("length", "changes", "digits", "symbols", "capitals", "consonants", "only_hex", "only_digits", "familiar", "named", "other_name", "assigned")
TRAINING_FINDINGS = 20_000
# Four letters in a row are familiar if this many labelled findings hold them; random strings rarely share any.
FAMILIAR_FINDINGS = 8
MOST_FAMILIAR = 5_000


@dataclass(frozen=True)
class SecretModel:
    """Familiar letter sequences, and the forest; no forest if the findings could not teach one."""

    familiar: list[str]
    forest: PipelineModel | None


def _share(candidate: Column, pattern: str) -> Column:
    return F.regexp_count(candidate, F.lit(pattern)) / F.greatest(F.length(candidate), F.lit(1))


def _sequences(text: Column) -> Column:
    """Every four letters in a row, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit("(?=([a-z]{4}))"), F.lit(1))


def candidate_features(findings: DataFrame, familiar: list[str]) -> DataFrame:
    """Add what the forest sees of a finding: ``candidate``, text ``before`` and ``after`` it, and ``path``, any of them null."""
    candidate, before, after, path = (F.coalesce(c, F.lit("")) for c in ("candidate", "before", "after", "path"))
    sequences = _sequences(candidate)
    words = lambda text, mark: F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[^\p{L}\s]"), F.lit(0)), lambda w: F.concat(F.lit(mark), w))
    # Only the line that the candidate stands in says what it is.
    line_before, line_after = F.substring_index(before, "\n", -1), F.substring_index(after, "\n", 1)
    beside = [F.slice(F.reverse(words(line_before, "before ")), 1, 5), F.slice(words(line_after, "after "), 1, 2), words(path, "path "), F.array(F.concat(F.lit("opens "), F.substring(candidate, 1, 4)))]
    return findings.withColumns({
        "length": F.least(F.length(candidate), F.lit(200)).cast("double"),
        "changes": _share(candidate, "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "digits": _share(candidate, "[0-9]"),
        "symbols": _share(candidate, "[^A-Za-z0-9_-]"),
        "capitals": _share(candidate, "[A-Z]"),
        "consonants": _share(candidate, "(?i)(?<=[b-df-hj-np-tv-xz])(?=[b-df-hj-np-tv-xz]{2})"),
        "only_hex": candidate.rlike("^([0-9a-f-]+|[0-9A-F-]+)$").cast("double"),
        "only_digits": candidate.rlike("^[0-9_-]+$").cast("double"),
        "familiar": F.size(F.filter(sequences, lambda s: s.isin(familiar))) / F.greatest(F.size(sequences), F.lit(1)),
        "named": line_before.rlike(CREDENTIAL_NAMES).cast("double"),
        "other_name": line_before.rlike(OTHER_NAMES).cast("double"),
        "assigned": line_before.rlike("[=:]>? *[\"'`]?$").cast("double"),
        "beside": F.array_distinct(F.concat(*beside)),
    })


def train_forest(findings: DataFrame, most: int = TRAINING_FINDINGS) -> SecretModel:
    """Learn from labelled findings, of which about ``most`` are drawn by hash if there are more.

    Besides the columns of ``candidate_features``, ``findings`` has ``is_secret``
    (rows where it is null are left out).  Without both answers there is no forest.
    """
    labelled = findings.filter("is_secret is not null and candidate is not null").select("candidate", "before", "after", "path", F.col("is_secret").cast("double").alias("label"))
    n = labelled.count()
    drawn = kept(labelled.filter(F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) < min(1.0, most / max(n, 1)) * 1_000_000))
    if drawn.select("label").distinct().count() < 2:
        return SecretModel([], None)
    held = drawn.select(F.explode(F.array_distinct(_sequences(F.concat_ws(" ", "candidate", "path")))).alias("sequence")).groupBy("sequence").count()
    familiar = [r.sequence for r in held.filter(F.col("count") >= FAMILIAR_FINDINGS).orderBy(F.desc("count"), "sequence").limit(MOST_FAMILIAR).collect()]
    # In one order, so that training again gives the same forest.
    rows = kept(candidate_features(drawn, familiar).repartition(1).sortWithinPartitions("candidate", "before", "after", "path", "label"))
    words = CountVectorizer(inputCol="beside", outputCol="words", vocabSize=200, minDF=5.0, binary=True)
    forest = RandomForestClassifier(featuresCol="seen", numTrees=40, maxDepth=10, minInstancesPerNode=3, featureSubsetStrategy="onethird", seed=7)
    return SecretModel(familiar, Pipeline(stages=[words, VectorAssembler(inputCols=[*FEATURES, "words"], outputCol="seen"), forest]).fit(rows))


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """``findings`` with the ``probability`` that each is a secret, null if the model has no forest."""
    others = [c for c in findings.columns if c != "probability"]
    if model.forest is None:
        return findings.select(*[F.col(f"`{c}`") for c in others], F.lit(None).cast("double").alias("probability"))
    seen = ("candidate", "before", "after", "path")
    rows = findings.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("finding"), *seen)
    return model.forest.transform(candidate_features(rows, model.familiar)).select("finding.*", vector_to_array("probability")[1].alias("probability"))


def find_secrets(docs: DataFrame, model: SecretModel, key: str = "doc_id", text: str = "text", path: str = "source", threshold: float = 0.5) -> DataFrame:
    """The secrets in every whole text, one row each.

    Output: the key, ``start`` and ``end`` in characters (end excluded),
    ``candidate`` and its ``probability``.  Texts without a candidate give no row;
    repeated rows give theirs again; a model without a forest finds nothing.
    """
    found = pattern_matches(docs.withColumn("_path", F.col(path).cast("string")), CANDIDATE, key, text, also=("_path",)).filter("match is not null")
    found = found.select(key, "start", "end", F.col("match").alias("candidate"), "before", "after", F.col("_path").alias("path"))
    return score_findings(found, model).filter(F.col("probability") > threshold).select(key, "start", "end", "candidate", "probability")
