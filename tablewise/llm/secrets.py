"""Finding secrets in text: wide patterns, then a random forest that removes false findings.

Everything runs as Spark SQL expressions and Spark's own forest.
"""

from __future__ import annotations

import json
import random
import string

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import read_table, saved

#: Words that announce a secret, and the signs between them and its value.
ANNOUNCED = r"(?i:passw(?:or)?d|passphrase|secret|token|api_?key|access_?key|auth|bearer|credential)(?i:s)?(?=[\s\"':=])[\"']?\s{0,3}(?:=>|[:=])?\s{0,3}"
#: What follows them: all between quotes after a sign, or an unbroken run without closing punctuation or further URL parameters.
VALUE = r"(?:(?<=[:=>]\s{0,3})(?:\"[^\s\"][^\"\n]*(?=\")|'[^\s'][^'\n]*(?='))|[\"']?[^\s\"'<>:=][^\s\"'<>]*?(?=&\w{1,40}=|[,;.)\]}]{0,3}(?:[\s\"'<>]|$)))"
#: Formats that providers give their keys.
KEY_FORMATS = r"(?<![A-Za-z0-9])(?:A(?:KIA|SIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9\-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_\-]{35})(?![A-Za-z0-9])"
#: An unbroken run of at least 12 token characters with a digit, or of 32 without one.
RUN = r"(?:(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]{12,}|[A-Za-z_+/\-]{32,})={0,2}"
#: The user's name in an address with a login, such as scheme://name:password@host, and the signs around it.
#: A name of 20 or more characters with a digit is rather a key, which the other patterns find.
LOGIN = r"://(?![A-Za-z_\-]*[0-9][A-Za-z0-9_\-]*(?<=[A-Za-z0-9_\-]{20}):)[^\s:/@?#\"'<>]{0,40}:"
#: A login with its password, an announced value with the words before it, a provider's key, or a run; the words may end a longer name.
CANDIDATE = rf"{LOGIN}[^\s/\"'<>]+(?=@[A-Za-z0-9\[])|(?<![A-Za-z0-9_+/\-])[A-Za-z0-9_+/\-]*?{ANNOUNCED}{VALUE}|{KEY_FORMATS}|(?<![A-Za-z0-9_+/\-]){RUN}"
#: The part of such a match before the value itself.
LEAD = rf"^(?:{LOGIN}|[A-Za-z0-9_+/\-]*?{ANNOUNCED}[\"']?)(?=.)"
NEIGHBOURHOOD = 48
MASK = "[SECRET]"
#: Words that announce a secret, just before its value.
ASSIGNMENT = rf"{ANNOUNCED}[\"']?$"
#: Words that announce a harmless value: checksums, identifiers, versions.
HARMLESS = r"(?i)(?:sha\d*|md5|commit|checksum|digest|uuid|isbn|revision|build|order|invoice|phone|tel)[\"']?\s{0,3}[:=#]?\s{0,3}[\"']?$"
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|x{6,}|0{8,}|1234567"
#: What stands for a password in a described address: its own name, or a variable to fill in.
STAND_IN = r"(?i)^(?:pass(?:word|wd)?|pwd|pw|secret|token|key|[$%{\[(*].*)$"
SAMPLE_PATH = r"(?i)test|example|sample|fixture|mock|docs?/"


def find_candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id, text_hash, number, start, candidate, before, after, path``.

    ``number`` counts a text's candidates from 0, ``start`` is the 0-based character.
    """
    text, where = F.coalesce("text", F.lit("")), F.col(path) if path in docs.columns else F.lit(None)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), where.cast("string").alias("path"), text.alias("text"))
    rows = rows.where(F.col("text").rlike(CANDIDATE))
    rows = rows.withColumns(
        {"found": F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), "between": F.split("text", CANDIDATE, -1)}
    ).drop("text")
    each = rows.select("doc_id", "text_hash", "path", "between", "found", F.posexplode("found").alias("number", "match"))
    each = each.withColumn("lead", F.regexp_extract("match", LEAD, 0))
    length = lambda parts: F.aggregate(parts, F.lit(0), lambda total, part: total + F.length(part))
    return each.select(
        "doc_id",
        "text_hash",
        "number",
        (length(F.slice("between", 1, F.col("number") + 1)) + length(F.slice("found", 1, F.col("number"))) + F.length("lead")).alias("start"),
        F.expr("substring(match, length(lead) + 1)").alias("candidate"),
        F.right(F.concat(F.get("between", "number"), "lead"), F.lit(NEIGHBOURHOOD)).alias("before"),
        F.left(F.get("between", F.col("number") + 1), F.lit(NEIGHBOURHOOD)).alias("after"),
        "path",
    )


def rule_label() -> Column:
    """1 for a confirmed secret, 0 for a confirmed false finding, NULL where no rule is sure."""
    value, announced = F.col("candidate"), F.col("before").rlike(ASSIGNMENT)
    signed = announced & F.col("before").rlike(r"[:=>]\s*[\"']?$")
    login = F.col("before").rlike(f"{LOGIN}$")
    return (
        F.when(value.rlike(PLACEHOLDER) | login & value.rlike(STAND_IN), 0)
        .when(value.rlike(KEY_FORMATS) | login, 1)
        .when(F.col("before").rlike(HARMLESS) | value.rlike(r"^[0-9\-+/]+$"), 0)
        .when(announced & value.rlike(f"^{RUN}$") | signed & value.rlike(r"^(?=\S*[0-9])(?=\S*[A-Za-z])\S{6,}$"), 1)
        .when(~value.rlike("[0-9]") & ~signed, 0)
    )


def frequent_words(findings: DataFrame, words: int = 300) -> list[str]:
    """The words met most often beside findings: a small dictionary of the corpus' own language."""
    beside = F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+"))
    counted = findings.select(beside.alias("word")).where("length(word) >= 3").groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(words).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the vector ``features``: length, character transitions, dictionary coverage, path, neighbours."""
    value, length = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    pairs = sorted({w[i : i + 2] for w in dictionary for i in range(len(w) - 1)})
    own_pairs = F.transform(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), lambda i: F.lower(F.substring(value, i, F.lit(2))))
    usual = F.size(F.filter(own_pairs, lambda p: F.array_contains(F.array(*map(F.lit, pairs)), p))) if pairs else F.lit(0)
    known = F.regexp_replace(F.lower(value), "|".join(sorted(dictionary, key=len, reverse=True)), "") if dictionary else value
    numbers = {
        "f_length": length,
        "f_digits": share("[0-9]"),
        "f_upper": share("[A-Z]"),
        "f_hex": share("[0-9a-f]"),
        "f_runs": F.length(kinds) / length,
        "f_distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "f_pairs": usual / length,
        "f_words": 1 - F.length(known) / length,
        "f_path": F.coalesce(F.col("path").rlike(SAMPLE_PATH), F.lit(False)),
        "f_sign": F.col("before").rlike(r"[:=]\s*[\"']?$"),
    }
    rows = findings.withColumns({k: v.cast("double") for k, v in numbers.items()})
    near = F.filter(F.split(F.lower(F.concat(F.right("before", F.lit(24)), F.lit(" "), F.left("after", F.lit(12)))), r"[^\p{L}]+"), lambda w: w != "")
    rows = HashingTF(inputCol="f_near", outputCol="f_neighbours", numFeatures=64, binary=True).transform(rows.withColumn("f_near", near))
    return VectorAssembler(inputCols=[*numbers, "f_neighbours"], outputCol="features").transform(rows).drop(*numbers, "f_near", "f_neighbours")


def example_findings(spark: SparkSession, words: list[str], each: int = 100) -> DataFrame:
    """Made-up findings of both labels, so that there is always something to learn from.

    Secrets are random characters, mostly behind a word that announces them; the others are
    numbers, dates, identifiers and addresses made of ``words``.
    """
    rng = random.Random(5)
    word = lambda: rng.choice(words or ["page", "news", "image", "list", "main", "view"])
    drawn = lambda signs, low, high: "".join(rng.choices(signs, k=rng.randint(low, high)))
    letters = string.ascii_letters + string.digits
    rows = []
    for i in range(each):
        value = drawn((letters, letters + "+/", "0123456789abcdef")[i % 3], 16, 44)
        before = (f'{word()} password = "', f"{word()} api_key: ", f"{word()} token=", f"{word()} {word()} ")[i % 4]
        rows.append({"candidate": value, "before": before, "after": f" {word()}", "label": 1})
        value = (
            drawn(string.digits, 12, 18),
            f"{word()}-{word()}-{word()}-{rng.randint(1, 2030)}",
            f"/{rng.randint(1990, 2030)}/{rng.randint(10, 12)}/{word()}-{word()}",
            f"{word()}_{word()}{rng.randint(1, 99)}_{word()}",
        )[i % 4]
        rows.append({"candidate": value, "before": f"{word()} {word()} ", "after": f" {word()}", "label": 0})
    schema = "array<struct<candidate:string,before:string,after:string,label:int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema))).withColumn("path", F.lit(None).cast("string"))


def training_sample(findings: DataFrame, rows: int) -> DataFrame:
    """The labelled ``findings``, about ``rows`` of each label drawn by a hash, with ``weight``: both labels weigh the same.

    A label with no more than ``rows`` findings is taken whole, however rare it is.
    """
    labelled = findings.where("label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    by_label = lambda value: F.coalesce(*(F.when(F.col("label") == k, F.lit(value(n))) for k, n in sizes.items()), F.lit(0.0))
    drawn = F.pmod(F.xxhash64("doc_id", "number"), F.lit(1_000_000)) < by_label(lambda n: min(1.0, rows / n) * 1_000_000)
    most = max((min(n, rows) for n in sizes.values()), default=1)
    return labelled.where(drawn).withColumn("weight", by_label(lambda n: most / min(n, rows)))


def judge_findings(findings: DataFrame, training_rows: int = 50_000) -> DataFrame:
    """``findings`` with ``score``, the forest's probability of a secret, and ``is_secret``.

    The forest learns from the findings whose ``label`` is 0 or 1, up to about
    ``training_rows`` of each, and from a few made-up ones of both kinds; it judges all.
    Whatever the forest says, a confirmed key in a provider's format and a login's password are
    secrets, and confirmed checksums, identifiers and versions are none.
    """
    dictionary = frequent_words(findings)
    examples = example_findings(findings.sparkSession, dictionary).withColumns({"doc_id": F.lit(None), "number": F.monotonically_increasing_id()})
    columns = ["doc_id", "number", "candidate", "before", "after", "path", "label"]
    sample = training_sample(findings.select(*columns).unionByName(examples.select(*columns)), training_rows)
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=40, maxDepth=7, seed=5, subsamplingRate=0.7)
    model = forest.fit(with_features(sample, dictionary).withColumn("label", F.col("label").cast("double")))
    judged = model.transform(with_features(findings, dictionary))
    login = F.col("before").rlike(f"{LOGIN}$")
    certain = (F.col("label") == 1) & (F.col("candidate").rlike(KEY_FORMATS) | login)
    harmless = (F.col("label") == 0) & (F.col("before").rlike(HARMLESS) | login)
    judged = judged.withColumn("score", F.when(certain, 1.0).when(harmless, 0.0).otherwise(F.get(vector_to_array("probability"), F.lit(1))))
    return judged.drop("features", "rawPrediction", "probability", "prediction").withColumn("is_secret", F.col("score") >= 0.5)


def scan_secrets(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """Every candidate in every text with its verdict: the columns of :func:`find_candidates`, ``label``, ``score``, ``is_secret``.

    ``path`` names a column that says where a text comes from.  NULL and empty texts have
    no candidates; repeated rows are each scanned; other columns are ignored.
    """
    return judge_findings(saved(find_candidates(docs, path).withColumn("label", rule_label())))


def mask_secrets(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[SECRET]`` and ``n_chars``, if present, brought up to date.

    All rows and columns stay; texts without a secret are unchanged.
    """
    secret = scan_secrets(docs, path).where("is_secret")
    masked = secret.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(F.collect_set("number").alias("_masked"))
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(masked, F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("row.text") == F.col("_hash")), "left")
    found = F.regexp_extract_all("row.text", F.lit(CANDIDATE), F.lit(0))
    shown = F.transform(found, lambda value, i: F.when(F.array_contains("_masked", i), F.concat(F.regexp_extract(value, LEAD, 0), F.lit(MASK))).otherwise(value))
    pieces = F.zip_with(F.split("row.text", CANDIDATE, -1), shown, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.col("_masked").isNotNull()
    rows = rows.select("row", changed.alias("_changed"), F.when(changed, F.array_join(pieces, "")).otherwise(F.col("row.text")).alias("_text"))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_changed"), F.length("_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every secret-like string in ``documents``; its value is shown as a digest only."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("value_sha256"), "score", "is_secret")
