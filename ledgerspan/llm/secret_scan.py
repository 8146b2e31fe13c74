"""Find credentials in texts, and remove them.

Any run of 16 or more letters, digits and signs with a digit in it is a
candidate, and so is whatever a text assigns to a word such as ``password``,
of any length, and the password in an address like
``scheme://user:password@host``.  Most are something else: card numbers,
identifiers, parts of paths, plain words.
A random forest tells them apart by length, how often the kind of character
changes, how much of the candidate is dictionary words, whether it lies in a
path, and the words around it.  It learns from labelled findings; where nobody
has labelled any, :func:`label_known_formats` does so by formats that leave no
doubt, and the forest judges the rest by what they have in common.

All of it is DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.sources import stored

#: The forest learns from at most so many labelled findings.
SAMPLE = 20_000
TREES, DEPTH = 20, 6
MASK = "[REDACTED]"

_SIGNS = "A-Za-z0-9+/_-"
_RUN = rf"(?<![{_SIGNS}])(?=[A-Za-z+/_-]*[0-9])[{_SIGNS}]{{16,}}"
_WORDS = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|bearer|credentials?)"
_CREDENTIAL_WORDS = rf"{_WORDS}[\"']?\s*[=:]{{0,2}}\s*[\"']?$"
# Marks go where a value begins, after an assignment and in an address; what leads there may have any length.
_ASSIGNED, _LOGIN = "\ufdd0", "\ufdd1"
_TO_LOGIN = r"(://[^\s/:@]*:)(?=[^\s/\"'<>]+@)"
_TO_VALUE = rf"({_WORDS}[\"']?\s*[=:]{{1,2}}\s*)"
# Values in quotes may hold spaces.  Others end at a space, or where the next setting of a list begins.
_QUOTED = "|".join(rf"(?<={_ASSIGNED}{q})(?=\S)(?:\\.|[^{q}\\\n])++(?={q})" for q in "\"'")
_BARE = (
    rf"(?<={_ASSIGNED}[\"']?)(?![=:{_LOGIN}])(?=[^\s\"']*[\p{{L}}\p{{N}}])[^\s\"']+?"
    r"(?=[.,;)\]}>]*(?:[\s\"']|\z)|[;&,][\w. -]{1,30}=)"
)
_CANDIDATE = rf"(?<={_LOGIN})[^\s/\"'<>]+(?=@)|{_QUOTED}|{_BARE}|{_RUN}"
_FEATURES = [
    "length",
    "transitions",
    "distinct_share",
    "digit_share",
    "dictionary_share",
    "in_path",
    "sample_path",
    "assigned",
    "named",
    "before_length",
    "after_length",
]


def vocabulary_words(spark: SparkSession, path: str) -> DataFrame:
    """Whole words (word) of four letters or more of a Tokenizers vocabulary file with ``</w>`` word ends."""
    content = F.from_json("value", "model struct<vocab: map<string, int>>")
    pieces = spark.read.text(path, wholetext=True).select(F.explode(F.map_keys(content["model"]["vocab"])).alias("piece"))
    return pieces.where(F.col("piece").rlike("^[a-z]{4,}</w>$")).select(F.regexp_replace("piece", "</w>$", "").alias("word"))


def _marked(text: Column) -> Column:
    """``text`` with a mark wherever something is assigned to a credential word or logs in to an address."""
    text = F.regexp_replace(text, F.lit(_TO_LOGIN), F.lit(f"$1{_LOGIN}"))
    return F.regexp_replace(text, F.lit(_TO_VALUE), F.lit(f"$1{_ASSIGNED}"))


def _plain(text: Column) -> Column:
    return F.translate(text, _ASSIGNED + _LOGIN, "")


def _in_parts(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) that hold candidates, with these as values and the parts of the text around them."""
    docs = docs.withColumn("marked", _marked(F.col("text"))).where(F.col("marked").rlike(_CANDIDATE))
    values = F.transform(F.regexp_extract_all("marked", F.lit(_CANDIDATE), F.lit(0)), _plain)
    parts = F.transform(F.split("marked", _CANDIDATE, -1), _plain)
    return docs.select(*[c for c in docs.columns if c != "marked"], values.alias("values"), parts.alias("parts"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text, source) with the words around it.

    Columns: doc_id, nth (its number among the candidates of the text, from 0),
    value, source, own (the value with what touches it), before (two words and
    what touches the value) and after (the next word).
    """
    found = _in_parts(docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")))

    def around(value: Column, i: Column) -> Column:
        # The text from the candidate before to the one after is enough to look at.
        near = lambda k: F.coalesce(F.get("parts", i + k), F.lit(""))
        beside = lambda k: F.coalesce(F.get("values", i + k), F.lit(""))
        left = F.concat(F.when(i > 0, F.concat(near(-1), beside(-1))).otherwise(""), near(0))
        right = F.concat(near(1), beside(1), near(2))
        return F.struct(
            i.cast("int").alias("nth"),
            value.alias("value"),
            F.concat(F.regexp_extract(left, r"\S*+$", 0), value, F.regexp_extract(right, r"^\S*", 0)).alias("own"),
            F.regexp_extract(left, r"(?:\S++\s++){0,2}\S*+$", 0).alias("before"),
            F.regexp_extract(right, r"^\S*\s+(\S+)", 1).alias("after"),
        )

    found = found.select("doc_id", "source", F.inline(F.transform("values", around)))
    return found.select("doc_id", "nth", "value", "source", "own", "before", "after")


def _named() -> Column:
    """Whether a credential word, or its place in an address, says that the value is a credential."""
    login = F.col("before").rlike(r"://[^\s/:@]*:$") & F.contains("own", F.concat(F.lit(":"), "value", F.lit("@")))
    return F.col("before").rlike(_CREDENTIAL_WORDS) | login


def _described(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``candidates`` with the columns the forest looks at."""
    value, length = F.col("value"), F.length("value")
    changes = "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
    runs = candidates.select("value").distinct()
    runs = runs.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    covered = runs.join(dictionary.distinct(), "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return candidates.join(covered, "value", "left").select(
        *candidates.columns,
        length.cast("double").alias("length"),
        (F.regexp_count(value, F.lit(changes)) / F.greatest(length - 1, F.lit(1))).alias("transitions"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("distinct_share"),
        (F.regexp_count(value, F.lit("[0-9]")) / length).alias("digit_share"),
        (F.coalesce("covered", F.lit(0)) / length).alias("dictionary_share"),
        F.col("own").rlike(r"://|^\.{0,2}/|/.*/|\.[a-z]{2,4}$").cast("double").alias("in_path"),
        F.coalesce(F.col("source").rlike("(?i)test|example|sample|fixture|mock"), F.lit(False)).cast("double").alias("sample_path"),
        F.col("before").rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"),
        _named().cast("double").alias("named"),
        F.length(F.regexp_extract("before", r"(\S*)\s*$", 1)).cast("double").alias("before_length"),
        F.length("after").cast("double").alias("after_length"),
    )


def label_known_formats(candidates: DataFrame) -> DataFrame:
    """``candidates`` with label: 1 for surely a credential, 0 for surely none, else null."""
    value = F.col("value")
    issued = value.rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^AIza[A-Za-z0-9_-]{35}$")
    # Settings often name where the credential is instead of holding it: ${NAME}, <name>, name(...), an address.
    reference = value.rlike(r"^\$\{|^\{\{|^<.*>?$|^\$[A-Z_]+$|^[A-Za-z_][\w.]*[(\[]|^[a-z]+://")
    random = value.rlike("[A-Za-z]") & value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= 8)
    named = _named() & F.col("before").rlike("[=:]\\s*[\"']?$")
    uuid = value.rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
    harmless = value.rlike("^[0-9_/+-]+$") | uuid | F.col("own").rlike("://|@")
    return candidates.withColumn("label", F.when(issued | (named & random & ~reference), 1.0).when(F.when(named, reference).otherwise(harmless), 0.0))


def scan_secrets(docs: DataFrame, dictionary: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """All candidates in ``docs`` (doc_id, text, source), each with score (0 to 1) and is_secret.

    ``findings`` has the columns of :func:`find_candidates` and label (1, 0 or
    null); without it the candidates found here are labelled by known formats.
    ``dictionary`` (word) should be a word list of bounded size.  Where labels
    of either kind are missing there is nothing to tell apart, and every
    candidate that is not labelled harmless counts as a secret.
    """
    candidates = stored(find_candidates(docs), "secret-candidates")
    labelled = label_known_formats(candidates) if findings is None else findings
    labelled = _described(labelled.where("label is not null"), dictionary)
    sample = stored(labelled.orderBy(F.xxhash64("value", "before"), "value", "before").limit(SAMPLE), "secret-findings")
    described = _described(candidates, dictionary)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    if sample.select("label").distinct().count() < 2:
        scored = label_known_formats(described).withColumn("score", F.coalesce("label", F.lit(1.0)))
    else:
        forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1)
        model = forest.fit(assembler.transform(sample))
        scored = model.transform(assembler.transform(described)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*candidates.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, dictionary: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with each secret in text replaced by ``MASK``; all rows and columns stay.

    A value that is a secret anywhere in a text is masked wherever it is a
    candidate there; the same letters inside other words stay.
    """
    secrets = scan_secrets(docs, dictionary, findings).where("is_secret")
    secrets = stored(secrets.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("value").alias("secrets")), "secrets")
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("doc_id").alias("of"), text.alias("text"))
    rows = rows.join(secrets, F.col("of").eqNullSafe(F.col("id")), "left")
    # Texts without secrets pass as they are.
    clean = rows.where("secrets is null").select("row.*")
    suspect = rows.where("secrets is not null").withColumn("marked", _marked(F.col("text")))
    values = F.transform(F.regexp_extract_all("marked", F.lit(_CANDIDATE), F.lit(0)), _plain)
    values = F.transform(values, lambda v: F.when(F.array_contains("secrets", v), F.lit(MASK)).otherwise(v))
    suspect = suspect.select("row", values.alias("values"), F.transform(F.split("marked", _CANDIDATE, -1), _plain).alias("parts"))
    masked = F.array_join(F.zip_with("parts", "values", lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    return clean.unionByName(suspect.select(*(masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))
